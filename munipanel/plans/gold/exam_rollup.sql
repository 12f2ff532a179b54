-- uses: silver_exams
WITH spellings AS (
    SELECT cod_mpio, ano, cole_depto_ubicacion AS departamento
    FROM silver_exams
    WHERE cole_depto_ubicacion IS NOT NULL
    GROUP BY cod_mpio, ano, cole_depto_ubicacion
    QUALIFY row_number() OVER (PARTITION BY cod_mpio, ano ORDER BY count(*) DESC, cole_depto_ubicacion) = 1
)
SELECT
    cod_mpio, ano, departamento,
    count(*) AS n_estudiantes,
    round(avg(punt_global)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_global,
    round(stddev_samp(punt_global)::DECIMAL(38, 9), 2)::DOUBLE AS sd_punt_global,
    list_sort(list(punt_global))[(count(*) + 1) // 2] AS med_punt_global,
    round(avg(punt_lectura_critica)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_lectura,
    round(avg(punt_matematicas)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_matematicas,
    round(avg(punt_c_naturales)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_naturales,
    round(avg(punt_sociales_ciudadanas)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_sociales,
    round(avg(punt_ingles)::DECIMAL(38, 9), 2)::DOUBLE AS avg_punt_ingles,
    round(avg(tiene_internet_bin)::DECIMAL(38, 14), 4)::DOUBLE AS pct_internet,
    round(avg(tiene_computador_bin)::DECIMAL(38, 14), 4)::DOUBLE AS pct_computador,
    round(avg(if(cole_area_ubicacion = 'RURAL', 1, 0))::DECIMAL(38, 14), 4)::DOUBLE AS pct_rural_colegio,
    round(avg(if(cole_naturaleza = 'OFICIAL', 1, 0))::DECIMAL(38, 14), 4)::DOUBLE AS pct_colegio_oficial
FROM silver_exams LEFT JOIN spellings USING (cod_mpio, ano)
WHERE cod_mpio IS NOT NULL AND ano IS NOT NULL
GROUP BY cod_mpio, ano, departamento
