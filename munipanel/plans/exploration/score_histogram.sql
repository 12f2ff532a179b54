-- uses: silver_exams
WITH scores AS (
    SELECT
        punt_global,
        min(punt_global) OVER () AS low,
        greatest(max(punt_global) OVER () - min(punt_global) OVER (), 1) AS width
    FROM silver_exams
), bins AS (
    SELECT unnest(range(50))::INTEGER AS bin, low, width, overall_mean
    FROM (SELECT low, width, avg(punt_global) AS overall_mean FROM scores GROUP BY low, width)
), counts AS (
    SELECT least(50 * (punt_global - low) // width, 49) AS bin, count(*) AS n FROM scores GROUP BY 1
)
SELECT
    bin, low + bin * width / 50 AS lower_edge, low + (bin + 1) * width / 50 AS upper_edge, coalesce(n, 0) AS n,
    overall_mean
FROM bins LEFT JOIN counts USING (bin)
