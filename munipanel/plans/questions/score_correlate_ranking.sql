-- uses: gold_panel
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (cod_mpio, departamento))::DOUBLE FROM gold_panel)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (avg_punt_global))))
), found AS (
    SELECT
        variable, listed_as,
        count(x) AS n,
        nullif(corr(x, avg_punt_global), 'NaN') AS r,
        nullif(corr(coalesce(x, 0), avg_punt_global), 'NaN') AS r_zero_filled
    FROM unnest([
        'pct_internet', 'accesos_per_capita_5_16', 'avg_velocidad_bajada', 'idx_privacion', 'pct_grupo_a',
        'pct_grupo_d', 'pct_rural_survey', 'pct_rural_colegio', 'cobertura_neta', 'desercion', 'aprobacion',
        'n_estudiantes', 'poblacion_5_16'
    ]) WITH ORDINALITY AS listed (variable, listed_as)
    LEFT JOIN cells USING (variable)
    GROUP BY variable, listed_as
)
SELECT
    variable, n, r, r_zero_filled,
    (row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, listed_as))::INTEGER AS place,
    CASE WHEN ahead > 0.02 THEN 'up' WHEN ahead < -0.02 THEN 'down' WHEN ahead IS NOT NULL THEN 'same' END
        AS versus_internet
FROM (SELECT *, abs(r) - (SELECT abs(r) FROM found WHERE variable = 'pct_internet') AS ahead FROM found)
