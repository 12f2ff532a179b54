-- uses: usable_persons
SELECT
    *,
    avg_i1 + avg_i2 + avg_i3 + avg_i4 + avg_i5 + avg_i6 + avg_i7 + avg_i8 + avg_i9 + avg_i10
        + avg_i11 + avg_i12 + avg_i13 + avg_i14 + avg_i15 AS idx_privacion
FROM (
    SELECT
        cod_mpio,
        count(*) AS n_personas,
        count(DISTINCT [corte, hogar]) AS n_hogares,
        sum(fex) AS fex_total,
        count(*) FILTER (zona = 2) / count(*) AS pct_rural,
        count(*) FILTER (grupo = 'A') / count(*) AS pct_grupo_a,
        count(*) FILTER (grupo = 'B') / count(*) AS pct_grupo_b,
        count(*) FILTER (grupo = 'C') / count(*) AS pct_grupo_c,
        count(*) FILTER (grupo = 'D') / count(*) AS pct_grupo_d,
        avg(COLUMNS('^i[0-9]+$')::DOUBLE) AS "avg_\0"
    FROM usable_persons
    GROUP BY cod_mpio
)
