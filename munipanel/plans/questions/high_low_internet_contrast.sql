-- uses: internet_quartiles
WITH cut AS (
    SELECT
        *,
        min(pct_internet) FILTER (5 * n_up_to >= n_all) OVER () AS p20,
        min(pct_internet) FILTER (5 * n_up_to >= 4 * n_all) OVER () AS p80
    FROM internet_quartiles
), tails AS (
    SELECT
        if(pct_internet >= p80, 'ALTA', 'BAJA') AS grupo,
        if(pct_internet >= p80, p80, p20) AS threshold,
        count(*) AS n,
        avg(avg_punt_global) AS avg_punt, stddev_samp(avg_punt_global) AS sd_punt,
        avg(pct_internet) AS avg_pct_internet, avg(idx_privacion) AS avg_privacion
    FROM cut
    WHERE pct_internet >= p80 OR pct_internet <= p20
    GROUP BY grupo, threshold
)
SELECT *, max(avg_punt) FILTER (grupo = 'ALTA') OVER () - max(avg_punt) FILTER (grupo = 'BAJA') OVER () AS gap
FROM tails
