-- uses: latest_panel
SELECT
    (row_number() OVER (ORDER BY avg_punt_global DESC, cod_mpio))::INTEGER AS place,
    cod_mpio, ano, departamento, n_estudiantes, avg_punt_global, pct_internet, idx_privacion, total_accesos
FROM latest_panel
QUALIFY place <= 15
