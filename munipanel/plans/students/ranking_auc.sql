-- uses: silver_exams
-- The ROC area comes from the rank sum of the positives (Mann and Whitney).
WITH ranked AS (
    SELECT
        subject, score, rango_punt_global = 'ALTO' AS is_high,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM silver_exams UNPIVOT (score FOR subject IN (COLUMNS('^punt_[^g]')))
    WINDOW ascending AS (PARTITION BY subject ORDER BY score)
), points AS (
    SELECT DISTINCT
        subject, score, count(*) FILTER (is_high) OVER falling AS hits, avg(is_high::INTEGER) OVER falling AS purity
    FROM ranked
    WINDOW falling AS (PARTITION BY subject ORDER BY score DESC)
), areas AS (
    SELECT subject, sum(piece) AS area
    FROM (
        SELECT subject,
            (hits - lag(hits, 1, 0) OVER falling) * (purity + lag(purity, 1, purity) OVER falling) / 2 AS piece
        FROM points
        WINDOW falling AS (PARTITION BY subject ORDER BY score DESC)
    )
    GROUP BY subject
)
SELECT
    subject,
    count(*) FILTER (is_high) AS n_pos,
    count(*) FILTER (NOT is_high) AS n_neg,
    (sum(mid_rank) FILTER (is_high) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc_roc,
    CASE WHEN n_pos * n_neg > 0 THEN area / n_pos END AS auc_pr
FROM unnest(['punt_lectura_critica', 'punt_matematicas', 'punt_c_naturales', 'punt_sociales_ciudadanas', 'punt_ingles'])
    AS listed (subject)
LEFT JOIN ranked USING (subject)
LEFT JOIN areas USING (subject)
GROUP BY subject, area
