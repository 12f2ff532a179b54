-- uses: silver_accesses
SELECT
    place, tecnologia, total_accesos,
    100 * total_accesos::DOUBLE / nullif(sum(total_accesos) OVER (), 0) AS pct_of_top,
    100 * total_accesos::DOUBLE / nullif(all_lines, 0) AS pct_of_all
FROM (
    SELECT
        (row_number() OVER (ORDER BY sum(num_accesos) DESC, tecnologia NULLS LAST))::INTEGER AS place,
        tecnologia,
        sum(num_accesos)::BIGINT AS total_accesos,
        sum(sum(num_accesos)) OVER () AS all_lines
    FROM silver_accesses
    GROUP BY tecnologia
)
WHERE place <= 8
