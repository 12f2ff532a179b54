-- uses: raw_values
WITH listed AS (
    SELECT 'exam_results' AS table_name, column_name FROM (DESCRIBE exam_results)
    UNION ALL SELECT 'internet_accesses', column_name FROM (DESCRIBE internet_accesses)
    UNION ALL SELECT 'survey_persons', column_name FROM (DESCRIBE survey_persons)
    UNION ALL SELECT 'education_stats', column_name FROM (DESCRIBE education_stats)
)
SELECT
    table_name, column_name,
    count(raw_values.table_name) AS n_rows,
    n_rows - count(text) AS n_null,
    100 * n_null / nullif(n_rows, 0) AS pct_null,
    n_rows > 0 AND n_null = n_rows AS all_null
FROM listed LEFT JOIN raw_values USING (table_name, column_name)
GROUP BY table_name, column_name
