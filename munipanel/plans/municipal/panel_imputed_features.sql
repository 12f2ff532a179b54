-- uses: gold_panel
WITH cells AS (
    SELECT *, quantile_disc(x, 0.5) OVER (PARTITION BY feature) AS median
    FROM (
        SELECT
            cod_mpio, ano, avg_punt_global AS label, pct_internet, accesos_per_capita_5_16, avg_velocidad_bajada,
            n_proveedores::DOUBLE AS n_proveedores, idx_privacion, pct_grupo_a, pct_rural_survey, cobertura_neta,
            desercion, aprobacion, n_estudiantes::DOUBLE AS n_estudiantes, poblacion_5_16::DOUBLE AS poblacion_5_16
        FROM gold_panel
        WHERE n_estudiantes >= 30
    )
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (cod_mpio, ano, label))))
)
SELECT * EXCLUDE (n_filled), n_filled
FROM (
    SELECT
        cod_mpio, ano, label, feature, coalesce(x, median) AS filled,
        (count(median) FILTER (x IS NULL) OVER (PARTITION BY cod_mpio, ano))::INTEGER AS n_filled
    FROM cells
)
PIVOT (max(filled) FOR feature IN (
    pct_internet, accesos_per_capita_5_16, avg_velocidad_bajada, n_proveedores, idx_privacion, pct_grupo_a,
    pct_rural_survey, cobertura_neta, desercion, aprobacion, n_estudiantes, poblacion_5_16
))
