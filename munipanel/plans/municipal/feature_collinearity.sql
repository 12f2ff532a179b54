-- uses: panel_imputed_features
-- The added row of nulls lists every pair even when there is nothing to model.
WITH cells AS (
    SELECT *, list_position([
        'pct_internet', 'accesos_per_capita_5_16', 'avg_velocidad_bajada', 'n_proveedores', 'idx_privacion',
        'pct_grupo_a', 'pct_rural_survey', 'cobertura_neta', 'desercion', 'aprobacion', 'n_estudiantes',
        'poblacion_5_16', 'label'
    ], variable) AS listed_as
    FROM (FROM panel_imputed_features UNION ALL BY NAME SELECT '' AS cod_mpio, 0 AS ano)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (cod_mpio, ano, n_filled))))
), pairs AS (
    SELECT a.variable AS var_a, b.variable AS var_b,
        CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS r
    FROM cells AS a JOIN cells AS b USING (cod_mpio, ano)
    WHERE a.listed_as < b.listed_as
    GROUP BY a.variable, b.variable
), strengths AS (
    SELECT var_a AS feature, round(coalesce(abs(r), 0), 12) AS strength FROM pairs WHERE var_b = 'label'
)
SELECT
    var_a, var_b, r,
    CASE WHEN var_b <> 'label' AND abs(r) > 0.85 THEN if(a.strength < b.strength, var_a, var_b) END AS dropped
FROM pairs
JOIN strengths AS a ON a.feature = var_a
LEFT JOIN strengths AS b ON b.feature = var_b
