-- uses: internet_quartiles
SELECT
    if(pct_rural_colegio >= 0.5, 'Rural', 'Urbano/Mixto') AS zona,
    count(*) FILTER (quartile = 1) AS n_q1,
    count(*) FILTER (quartile = 2) AS n_q2,
    count(*) FILTER (quartile = 3) AS n_q3,
    count(*) FILTER (quartile = 4) AS n_q4,
    avg(avg_punt_global) FILTER (quartile = 1) AS avg_q1,
    avg(avg_punt_global) FILTER (quartile = 2) AS avg_q2,
    avg(avg_punt_global) FILTER (quartile = 3) AS avg_q3,
    avg(avg_punt_global) FILTER (quartile = 4) AS avg_q4
FROM internet_quartiles
GROUP BY zona
