-- uses: internet_quartiles
SELECT
    stratum,
    count(idx_privacion) AS n,
    nullif(corr(idx_privacion, avg_punt_global), 'NaN') AS r,
    avg(avg_punt_global) AS avg_punt
FROM unnest(['Q1', 'Q2', 'Q3', 'Q4', 'ALL']) AS listed (stratum)
LEFT JOIN (
    SELECT unnest(['Q' || quartile, 'ALL']) AS stratum, * FROM internet_quartiles WHERE idx_privacion IS NOT NULL
) USING (stratum)
GROUP BY stratum
