WITH exams AS (
    SELECT
        lpad(nullif(regexp_extract(cole_cod_mcpio_ubicacion, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS cod_mpio,
        CAST(nullif(regexp_extract(periodo, '^[0-9]{4}'), '') AS INTEGER) AS ano,
        TRY_CAST(regexp_extract(punt_global, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS score,
        translate(upper(cole_nombre_establecimiento), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS school,
        cole_naturaleza AS kind, cole_area_ubicacion AS area
    FROM exam_results
), placed AS (
    SELECT *, avg(score) OVER (PARTITION BY cod_mpio, ano, school) AS school_mean
    FROM exams
    WHERE score BETWEEN 1 AND 499 AND cod_mpio IS NOT NULL AND ano IS NOT NULL
)
SELECT
    cod_mpio, ano, count(*) AS n_estudiantes, count(DISTINCT school) AS n_schools,
    CASE WHEN count(DISTINCT score) FILTER (school IS NOT NULL) > 1
        THEN var_pop(school_mean) FILTER (school IS NOT NULL) / var_pop(score) FILTER (school IS NOT NULL)
    END AS between_school_share,
    avg(score) FILTER (kind = 'NO OFICIAL') - avg(score) FILTER (kind = 'OFICIAL') AS private_gap,
    avg(score) FILTER (area = 'URBANO') - avg(score) FILTER (area = 'RURAL') AS urban_gap
FROM placed
GROUP BY cod_mpio, ano
