-- uses: gold_panel
SELECT
    ano, count(*) AS n, count(*) FILTER (rural) AS n_rural,
    avg(pct_internet) AS avg_pct_internet, avg(avg_punt_global) AS avg_punt,
    avg(pct_internet) FILTER (NOT rural) - avg(pct_internet) FILTER (rural) AS internet_zone_gap,
    avg(avg_punt_global) FILTER (NOT rural) - avg(avg_punt_global) FILTER (rural) AS score_zone_gap
FROM (SELECT *, pct_rural_colegio >= 0.5 AS rural FROM gold_panel)
GROUP BY ano
