-- Every cell of the four raw sources.
SELECT 'exam_results' AS table_name, * FROM exam_results UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'internet_accesses', * FROM internet_accesses UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'survey_persons', * FROM survey_persons UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'education_stats', * FROM education_stats UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
