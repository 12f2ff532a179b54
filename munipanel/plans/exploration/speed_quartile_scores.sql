-- uses: gold_panel
SELECT quartile, count(*) AS n, avg(avg_velocidad_bajada) AS avg_speed, avg(avg_punt_global) AS avg_punt
FROM (
    SELECT *, least(1 + 4 * count(*) OVER (ORDER BY avg_velocidad_bajada) // count(*) OVER (), 4)::INTEGER AS quartile
    FROM gold_panel
    WHERE avg_velocidad_bajada IS NOT NULL
)
GROUP BY quartile
