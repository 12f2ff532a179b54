-- uses: csv_records
WITH shapes AS (
    SELECT
        file_id,
        max(len(header.fields)) AS n_columns,
        count(*) - 1 AS n_records,
        count(*) FILTER (len(record.fields) < len(header.fields)) AS n_short,
        count(*) FILTER (len(record.fields) > len(header.fields)) AS n_long
    FROM csv_records AS record JOIN csv_records AS header USING (file_id)
    WHERE header.record_no = 1
    GROUP BY file_id
)
SELECT
    file_id, dataset,
    strlen(content) AS n_bytes,
    coalesce(n_columns, 0)::INTEGER AS n_columns,
    coalesce(n_records, 0) AS n_records,
    coalesce(n_short, 0) AS n_short,
    coalesce(n_long, 0) AS n_long,
    coalesce(
        n_columns = CASE dataset WHEN 'exams' THEN 24 WHEN 'survey' THEN 24 WHEN 'accesses' THEN 12
            WHEN 'education' THEN 41 END,
        false
    ) AS header_ok
FROM csv_files LEFT JOIN shapes USING (file_id)
