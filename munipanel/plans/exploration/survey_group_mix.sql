-- uses: usable_persons
SELECT
    grupo,
    count(cod_mpio) AS n_personas,
    100 * coalesce(sum(1 / size), 0) / (SELECT nullif(count(DISTINCT cod_mpio), 0) FROM usable_persons)
        AS pct_municipal,
    100 * count(cod_mpio) / (SELECT nullif(count(*), 0) FROM usable_persons) AS pct_personas,
    100 * coalesce(sum(fex), 0) / (SELECT nullif(sum(fex), 0) FROM usable_persons) AS pct_weighted
FROM unnest(['A', 'B', 'C', 'D']) AS listed (grupo)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY cod_mpio) AS size FROM usable_persons) USING (grupo)
GROUP BY grupo
