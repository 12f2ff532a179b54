-- uses: gold_panel
SELECT
    quartile, count(*) AS n, avg(pct_internet) AS avg_pct_internet, avg(avg_punt_global) AS avg_punt,
    (SELECT nullif(corr(cobertura_neta, pct_internet), 'NaN') FROM gold_panel) AS r_coverage,
    (SELECT nullif(corr(tasa_matriculacion_5_16, pct_internet), 'NaN') FROM gold_panel) AS r_enrolment
FROM (
    SELECT *, least(1 + 4 * count(*) OVER (ORDER BY cobertura_neta) // count(*) OVER (), 4)::INTEGER AS quartile
    FROM gold_panel
    WHERE cobertura_neta IS NOT NULL
)
GROUP BY quartile
