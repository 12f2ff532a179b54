-- uses: gold_panel
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (cod_mpio, departamento))::DOUBLE FROM gold_panel)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
)
SELECT
    variable,
    count(x) AS n, count(cells.variable) - count(x) AS n_null,
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS lowest, max(x) AS highest
FROM unnest([
    'n_estudiantes', 'avg_punt_global', 'pct_internet', 'accesos_per_capita_5_16', 'idx_privacion', 'pct_grupo_a',
    'cobertura_neta', 'desercion'
]) AS listed (variable)
LEFT JOIN cells USING (variable)
GROUP BY variable
