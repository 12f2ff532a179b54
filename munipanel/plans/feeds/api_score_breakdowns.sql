-- uses: exam_api_load
SELECT
    dimension, coalesce(given, 'SIN INFORMACION') AS category, count(*) AS n,
    avg(punt_global) AS avg_global, avg(punt_matematicas) AS avg_matematicas, avg(punt_ingles) AS avg_ingles
FROM exam_api_load
UNPIVOT INCLUDE NULLS (given FOR dimension IN (cole_depto_ubicacion, cole_naturaleza, fami_estratovivienda, periodo))
WHERE punt_global BETWEEN 1 AND 499
GROUP BY dimension, category
