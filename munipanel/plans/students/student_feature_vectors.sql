-- uses: silver_exams
WITH students AS MATERIALIZED (
    SELECT row_number() OVER () AS exam, * FROM silver_exams
), answers AS (
    SELECT exam, unnest(range(10)) AS column_no, unnest([
        cole_area_ubicacion, cole_naturaleza, cole_bilingue, cole_calendario, cole_jornada, cole_caracter,
        cole_genero, estu_genero, fami_estratovivienda, cod_depto
    ]) AS category
    FROM students
    UNION ALL SELECT exam, 10, NULL FROM students WHERE tiene_internet_bin = 1
    UNION ALL SELECT exam, 11, NULL FROM students WHERE tiene_computador_bin = 1
    -- Null slots and flag slots exist even when no student sets them.
    UNION ALL SELECT NULL, unnest(range(12)), NULL
), slots AS (
    SELECT
        column_no, category,
        (row_number() OVER (ORDER BY column_no, category IS NULL, count(exam) DESC, category) - 1)::INTEGER AS slot,
        (count(*) OVER ())::INTEGER AS n_slots,
        count(exam) AS n_set
    FROM answers
    GROUP BY column_no, category
), scaled AS (
    SELECT *, CASE WHEN n_set BETWEEN 1 AND n - 1 THEN 1 / sqrt(n_set * (1 - n_set / n) / (n - 1)) ELSE 0 END AS weight
    FROM (SELECT *, (SELECT count(*) FROM students) AS n FROM slots)
)
SELECT
    estu_consecutivo,
    list_position(['ALTO', 'BAJO', 'MEDIO'], rango_punt_global) - 1 AS label,
    n_slots,
    list(slot ORDER BY slot) AS slots,
    list(weight ORDER BY slot) AS slot_values
FROM students
JOIN answers USING (exam)
JOIN scaled ON scaled.column_no = answers.column_no AND scaled.category IS NOT DISTINCT FROM answers.category
GROUP BY exam, estu_consecutivo, rango_punt_global, n_slots
