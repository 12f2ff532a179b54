-- uses: silver_exams, gold_panel
SELECT
    estu_consecutivo, cod_mpio, ano, punt_global, tiene_internet_bin, n_estudiantes, avg_punt_global, pct_internet,
    total_accesos, accesos_per_capita_5_16, cobertura_neta, idx_privacion
FROM silver_exams LEFT JOIN gold_panel USING (cod_mpio, ano)
