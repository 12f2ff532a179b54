-- uses: anomaly_snapshot
SELECT
    cod_mpio, ano, departamento, n_estudiantes, avg_punt_global, pct_internet, idx_privacion, pct_grupo_a,
    cobertura_neta, desercion, internet_threshold, score_threshold
FROM anomaly_snapshot
WHERE is_anomalous
