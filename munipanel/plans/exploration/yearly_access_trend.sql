-- uses: silver_accesses
SELECT ano, sum(num_accesos)::BIGINT AS total_accesos, count(DISTINCT cod_mpio) AS n_municipios
FROM silver_accesses
WHERE ano IS NOT NULL
GROUP BY ano
