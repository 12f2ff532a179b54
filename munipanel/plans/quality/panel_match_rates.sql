-- uses: exam_rollup, access_rollup, silver_education, silver_survey
WITH sightings AS (
    SELECT unnest(['accesses', 'education', 'survey']) AS source_name, ano, cod_mpio, true AS in_panel FROM exam_rollup
    UNION ALL SELECT 'accesses', ano, cod_mpio, false FROM access_rollup
    UNION ALL SELECT 'education', ano, cod_mpio, false FROM silver_education
    UNION ALL SELECT 'survey', unnest((SELECT list(DISTINCT ano) FROM exam_rollup)), cod_mpio, false FROM silver_survey
), keys AS (
    SELECT source_name, ano, bool_or(in_panel) AS is_used, count(*) FILTER (NOT in_panel) AS n_offered
    FROM sightings
    GROUP BY source_name, ano, cod_mpio
)
SELECT
    source_name, ano,
    count(*) FILTER (is_used) AS n_panel,
    count(*) FILTER (is_used AND n_offered > 0) AS n_matched,
    n_matched / nullif(n_panel, 0) AS match_rate,
    count(*) FILTER (NOT is_used) AS n_unused,
    count(*) FILTER (n_offered > 1) AS n_repeated
FROM keys
GROUP BY source_name, ano
HAVING n_panel > 0
