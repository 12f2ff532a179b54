WITH distinct_rows AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(salario), salario, NULL) AS salario, if(isfinite(satisfaccion), satisfaccion, NULL) AS satisfaccion
    )
    FROM employees
), usual AS (
    SELECT * FROM distinct_rows
    WHERE (salario >= (
        SELECT avg(salario) + 3 * stddev_samp(salario) FROM distinct_rows HAVING count(DISTINCT salario) > 1
    )) IS NOT TRUE
)
SELECT *
FROM (
    SELECT * REPLACE (
        coalesce(edad, (SELECT quantile_disc(edad, 0.5) FROM usual)) AS edad,
        coalesce(salario, (SELECT quantile_disc(salario, 0.5) FROM usual)) AS salario,
        coalesce(
            dept, (SELECT dept FROM usual WHERE dept IS NOT NULL GROUP BY dept ORDER BY count(*) DESC, dept LIMIT 1)
        ) AS dept
    )
    FROM usual
)
WHERE COLUMNS(*) IS NOT NULL AND abandono IN (0, 1)
