-- uses: latest_panel
SELECT
    side,
    (row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -1, 1) * avg_punt_global, cod_mpio))::INTEGER
        AS place,
    cod_mpio, departamento, n_estudiantes, avg_punt_global, pct_internet, pct_rural_colegio, idx_privacion
FROM (SELECT unnest(['top', 'bottom']) AS side, * FROM latest_panel WHERE n_estudiantes >= 30)
QUALIFY place <= 10
