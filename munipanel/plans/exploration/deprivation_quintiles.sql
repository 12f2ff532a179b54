-- uses: gold_panel
-- An edge lies at or below a value exactly when that share of the rows does.
SELECT
    quintile, count(*) AS n,
    avg(idx_privacion) AS avg_privacion, avg(avg_punt_global) AS avg_punt, avg(pct_internet) AS avg_pct_internet
FROM (
    SELECT *, least(1 + 5 * count(*) OVER (ORDER BY idx_privacion) // count(*) OVER (), 5)::INTEGER AS quintile
    FROM gold_panel
    WHERE idx_privacion IS NOT NULL
)
GROUP BY quintile
