-- uses: gold_panel
-- The panel with each row's quartile. An edge lies at or below a value exactly when that share of the rows does.
SELECT *, least(1 + 4 * n_up_to // n_all, 4)::INTEGER AS quartile
FROM (SELECT *, count(*) OVER (ORDER BY pct_internet) AS n_up_to, count(*) OVER () AS n_all FROM gold_panel)
