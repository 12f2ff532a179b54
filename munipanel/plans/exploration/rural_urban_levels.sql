-- uses: gold_panel
SELECT
    if(pct_rural_colegio >= 0.5, 'Rural', 'Urbano/Mixto') AS zona, year_label, count(*) AS n,
    avg(avg_punt_global) AS avg_punt, avg(pct_internet) AS avg_pct_internet
FROM (SELECT *, unnest([ano::VARCHAR, 'ALL']) AS year_label FROM gold_panel)
GROUP BY ALL
