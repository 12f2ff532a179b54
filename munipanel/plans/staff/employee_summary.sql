WITH cells AS (
    SELECT variable, if(isfinite(given), given, NULL) AS x
    FROM (SELECT COLUMNS(* EXCLUDE (id, dept))::DOUBLE FROM employees)
    UNPIVOT INCLUDE NULLS (given FOR variable IN (COLUMNS(*)))
)
SELECT
    variable,
    count(x) AS n, count(cells.variable) - count(x) AS n_null,
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS lowest, max(x) AS highest
FROM unnest(['edad', 'salario', 'antiguedad', 'satisfaccion', 'abandono']) AS listed (variable)
LEFT JOIN cells USING (variable)
GROUP BY variable
