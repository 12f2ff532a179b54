-- uses: employee_cleaning
-- The added row of nulls lists every pair even when there are no employees.
WITH cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, dept))::DOUBLE FROM employee_cleaning UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    a.variable AS var_a, b.variable AS var_b, count(a.x) AS n,
    CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS r
FROM cells AS a JOIN cells AS b ON a.id IS NOT DISTINCT FROM b.id
GROUP BY a.variable, b.variable
