-- uses: gold_panel
SELECT cod_mpio, ano, idx_privacion, avg_punt_global, n_estudiantes, pct_rural_survey
FROM gold_panel
WHERE idx_privacion IS NOT NULL
