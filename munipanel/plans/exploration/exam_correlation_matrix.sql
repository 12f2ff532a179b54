-- uses: silver_exams
-- The added row of nulls lists every pair even when there are no exams.
WITH cells AS (
    FROM (
        SELECT row_number() OVER () AS exam, COLUMNS('^(punt|tiene)_.*')::DOUBLE AS "\0" FROM silver_exams
        UNION ALL BY NAME SELECT 0 AS exam
    )
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (exam))))
)
SELECT
    a.variable AS var_a, b.variable AS var_b,
    count(a.x + b.x) AS n,
    CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
        THEN corr(a.x, b.x) END AS r
FROM cells AS a JOIN cells AS b USING (exam)
GROUP BY a.variable, b.variable
