-- uses: silver_education
SELECT
    ano, count(*) AS n_rows,
    100 * avg(cobertura_neta) AS pct_neta,
    100 * avg(cobertura_neta_primaria) AS pct_primaria,
    100 * avg(cobertura_neta_secundaria) AS pct_secundaria,
    100 * avg(cobertura_neta_media) AS pct_media
FROM silver_education
GROUP BY ano
