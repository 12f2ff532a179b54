-- uses: csv_records
SELECT *, count(*) OVER (PARTITION BY file_id, slug) > 1 AS collides
FROM (
    SELECT *, upper(translate(strip_accents(raw_name), ' -,', '__')) AS slug
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS raw_name
        FROM csv_records
        WHERE record_no = 1
    )
)
