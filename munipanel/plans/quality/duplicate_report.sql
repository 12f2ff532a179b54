WITH copies AS (
    SELECT 'exam_results' AS table_name, count(*) AS n FROM exam_results AS whole_row GROUP BY whole_row
    UNION ALL SELECT 'internet_accesses', count(*) FROM internet_accesses AS whole_row GROUP BY whole_row
    UNION ALL SELECT 'survey_persons', count(*) FROM survey_persons AS whole_row GROUP BY whole_row
    UNION ALL SELECT 'education_stats', count(*) FROM education_stats AS whole_row GROUP BY whole_row
    UNION ALL SELECT 'employees', count(*) FROM employees AS whole_row GROUP BY whole_row
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_distinct,
    coalesce(sum(n - 1), 0)::BIGINT AS n_surplus,
    count(*) FILTER (n > 1) AS n_groups,
    sum(if(n > 1, n, 0))::BIGINT AS n_rows_in_groups
FROM unnest(['exam_results', 'internet_accesses', 'survey_persons', 'education_stats', 'employees'])
    AS listed (table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
