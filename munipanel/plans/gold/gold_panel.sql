-- uses: exam_rollup, access_rollup, silver_education, silver_survey
WITH versions AS (
    SELECT DISTINCT
        cod_mpio, ano, poblacion_5_16, tasa_matriculacion_5_16, cobertura_neta, cobertura_neta_primaria,
        cobertura_neta_secundaria, cobertura_neta_media, desercion, aprobacion, reprobacion, repitencia,
        tamano_promedio_de_grupo, sedes_conectadas_a_internet
    FROM silver_education
), schooling AS (
    SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY cod_mpio, ano) = 1
), poverty AS (
    SELECT
        cod_mpio, n_personas AS survey_n_personas, n_hogares AS survey_n_hogares,
        fex_total AS survey_poblacion_expandida, idx_privacion, pct_grupo_a, pct_grupo_b, pct_grupo_c, pct_grupo_d,
        pct_rural AS pct_rural_survey
    FROM silver_survey
)
SELECT
    *,
    total_accesos / poblacion_5_16 AS accesos_per_capita_5_16,
    pct_internet - total_accesos / poblacion_5_16 AS internet_gap
FROM exam_rollup
LEFT JOIN access_rollup USING (cod_mpio, ano)
LEFT JOIN schooling USING (cod_mpio, ano)
LEFT JOIN poverty USING (cod_mpio)
