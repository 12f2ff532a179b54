SELECT
    file_id,
    strlen(content) AS n_bytes,
    count(*) OVER (PARTITION BY content) AS n_copies,
    first_value(file_id) OVER copies AS kept_file_id,
    row_number() OVER copies > 1 AS is_surplus
FROM csv_files
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_id)
