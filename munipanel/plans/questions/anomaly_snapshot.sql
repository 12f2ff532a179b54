-- uses: latest_panel
-- The latest year's municipalities with enough students, each marked as anomalous or not.
SELECT *, pct_internet >= internet_threshold AND avg_punt_global <= score_threshold AS is_anomalous
FROM (
    SELECT
        *,
        list_sort(list(pct_internet) OVER ())[(3 * count(*) OVER () + 3) // 4] AS internet_threshold,
        list_sort(list(avg_punt_global) OVER ())[(count(*) OVER () + 3) // 4] AS score_threshold
    FROM latest_panel
    WHERE n_estudiantes >= 30
)
