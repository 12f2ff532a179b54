-- uses: silver_exams
SELECT
    ano, measure,
    count(score) AS n, avg(score) AS mean, stddev_samp(score) AS sd, min(score) AS lowest, max(score) AS highest
FROM (SELECT ano, COLUMNS('^punt_.*')::DOUBLE AS "\0" FROM silver_exams WHERE ano IS NOT NULL)
UNPIVOT INCLUDE NULLS (score FOR measure IN (COLUMNS('^punt_')))
GROUP BY ano, measure
