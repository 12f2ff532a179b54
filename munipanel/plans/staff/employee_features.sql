-- uses: employee_cleaning
WITH staff AS (
    SELECT *, if(('0x' || md5(id::VARCHAR)[:8])::BIGINT % 100 >= 75, 'test', 'train') AS split FROM employee_cleaning
), units AS (
    SELECT dept, row_number() OVER (ORDER BY count(*) DESC, dept) - 1 AS unit_no
    FROM staff
    WHERE split = 'train'
    GROUP BY dept
), indexed AS (
    SELECT *, coalesce(unit_no, (SELECT count(*) FROM units))::INTEGER AS dept_idx
    FROM staff LEFT JOIN units USING (dept)
), cells AS (
    SELECT
        id, split, abandono AS label, dept_idx,
        CASE WHEN satisfaccion < 1 THEN NULL WHEN satisfaccion < 2.5 THEN 0 WHEN satisfaccion < 3.5 THEN 1
            WHEN satisfaccion <= 5.1 THEN 2 END AS satisf_grupo,
        unnest(['z_edad', 'z_salario', 'z_antiguedad', 'z_satisfaccion', 'z_dept_idx']) AS trait,
        unnest([edad, salario, antiguedad, satisfaccion, dept_idx]) AS x
    FROM indexed
), scales AS (
    SELECT trait, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY trait
    HAVING count(DISTINCT x) > 1
)
FROM (
    SELECT id, split, label, dept_idx, satisf_grupo, trait, coalesce((x - mean) / deviation, 0) AS scaled
    FROM cells LEFT JOIN scales USING (trait)
)
PIVOT (max(scaled) FOR trait IN (z_edad, z_salario, z_antiguedad, z_satisfaccion, z_dept_idx))
