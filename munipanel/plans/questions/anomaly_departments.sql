-- uses: connected_low_scorers
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, departamento NULLS LAST))::INTEGER AS place,
    departamento,
    count(*) AS n_anomalous
FROM connected_low_scorers
GROUP BY departamento
QUALIFY place <= 10
