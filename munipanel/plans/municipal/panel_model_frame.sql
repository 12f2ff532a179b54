-- uses: panel_imputed_features, feature_collinearity
WITH cells AS (
    SELECT *, if(('0x' || md5(cod_mpio || '|' || ano)[:8])::BIGINT % 100 >= 80, 'test', 'train') AS split
    FROM panel_imputed_features
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (cod_mpio, ano, label, n_filled))))
    WHERE feature NOT IN (SELECT dropped FROM feature_collinearity WHERE dropped IS NOT NULL)
), scales AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
    HAVING count(DISTINCT x) > 1
)
FROM (
    SELECT cod_mpio, ano, split, label, feature, coalesce((x - mean) / deviation, 0) AS scaled
    FROM cells LEFT JOIN scales USING (feature)
)
PIVOT (max(scaled) FOR feature IN (
    pct_internet, accesos_per_capita_5_16, avg_velocidad_bajada, n_proveedores, idx_privacion, pct_grupo_a,
    pct_rural_survey, cobertura_neta, desercion, aprobacion, n_estudiantes, poblacion_5_16
))
