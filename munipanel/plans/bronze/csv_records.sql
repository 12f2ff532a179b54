-- The records of every landed file as lists of fields. The header has record_no 1.
SELECT
    file_id, dataset, record_no,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)
    ] AS fields
FROM (
    SELECT file_id, dataset, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT
            file_id, dataset,
            [
                regexp_replace(line, '\r?\n$', '')
                FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\n])*\n?')
                IF NOT regexp_full_match(line, '(\r?\n)?')
            ] AS records
        FROM csv_files
    )
)
