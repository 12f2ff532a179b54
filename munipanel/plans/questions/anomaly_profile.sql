-- uses: anomaly_snapshot
SELECT
    grupo, count(cod_mpio) AS n,
    avg(pct_internet) AS avg_pct_internet, avg(avg_punt_global) AS avg_punt, avg(idx_privacion) AS avg_privacion,
    avg(pct_grupo_a) AS avg_pct_grupo_a, avg(desercion) AS avg_desercion, avg(cobertura_neta) AS avg_cobertura
FROM (VALUES ('anomalous', true), ('rest', false)) AS sides (grupo, is_anomalous)
LEFT JOIN anomaly_snapshot USING (is_anomalous)
GROUP BY grupo
