-- uses: silver_exams
SELECT (row_number() OVER (ORDER BY avg_punt DESC, departamento))::INTEGER AS place, *
FROM (
    SELECT cole_depto_ubicacion AS departamento, count(*) AS n, avg(punt_global) AS avg_punt
    FROM silver_exams
    WHERE cole_depto_ubicacion IS NOT NULL
    GROUP BY cole_depto_ubicacion
    HAVING n >= 1000
)
QUALIFY place <= 20
