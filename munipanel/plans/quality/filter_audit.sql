-- uses: typed_exams, typed_accesses, typed_persons, typed_education
WITH outcomes AS (
    SELECT 'exam_results' AS table_name, [punt_global IS NOT NULL, punt_global > 0, punt_global < 500] AS passed
    FROM typed_exams
    UNION ALL SELECT 'internet_accesses', [num_accesos >= 0, velocidad_bajada > 0] FROM typed_accesses
    UNION ALL SELECT 'survey_persons', [cod_mpio IS NOT NULL, grupo IN ('A', 'B', 'C', 'D')] FROM typed_persons
    UNION ALL SELECT 'education_stats', [cod_mpio IS NOT NULL AND ano IS NOT NULL, poblacion_5_16 > 0]
    FROM typed_education
), failures AS (
    SELECT table_name, list_position([ok IS TRUE FOR ok IN passed] || [false], false) AS failed_step FROM outcomes
), steps AS (
    SELECT table_name, unnest(numbers) AS step
    FROM (
        VALUES ('exam_results', [1, 2, 3]), ('internet_accesses', [1, 2]), ('survey_persons', [1, 2]),
            ('education_stats', [1, 2])
    ) AS rules (table_name, numbers)
)
SELECT
    table_name, step,
    count(*) FILTER (failed_step >= step) AS rows_in,
    count(*) FILTER (failed_step > step) AS rows_out,
    count(*) FILTER (failed_step = step) AS removed,
    100 * removed / nullif(count(failed_step), 0) AS pct_removed
FROM steps LEFT JOIN failures USING (table_name)
GROUP BY table_name, step
