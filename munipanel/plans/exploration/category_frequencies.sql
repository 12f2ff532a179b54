-- uses: silver_exams
SELECT
    column_name, category,
    count(*) AS n,
    count(*) / (SELECT count(*) FROM silver_exams) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST))::INTEGER AS place,
    category IS NOT NULL
        AND row_number() OVER (PARTITION BY column_name ORDER BY category IS NULL, count(*) DESC, category) = 1
        AS is_mode
FROM silver_exams
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    cod_depto, cole_area_ubicacion, cole_bilingue, cole_calendario, cole_caracter, cole_naturaleza, cole_jornada,
    cole_genero, estu_genero, fami_estratovivienda, fami_tieneinternet, fami_tienecomputador, rango_punt_global
))
GROUP BY column_name, category
