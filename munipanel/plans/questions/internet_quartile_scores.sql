-- uses: internet_quartiles
SELECT
    quartile,
    ['Q1 (bajo)', 'Q2', 'Q3', 'Q4 (alto)'][quartile] AS label,
    CASE WHEN quartile > 1 THEN min(pct_internet) END AS lower_edge,
    count(*) AS n,
    avg(avg_punt_global) AS avg_punt,
    (SELECT nullif(corr(pct_internet, avg_punt_global), 'NaN') FROM internet_quartiles) AS r_all
FROM internet_quartiles
GROUP BY quartile
