-- Every raw row of the education statistics, typed.
SELECT
    TRY_CAST(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS ano,
    lpad(nullif(regexp_extract(codigo_municipio, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS cod_mpio,
    municipio,
    lpad(nullif(regexp_extract(codigo_departamento, '^ *([0-9]{1,2}) *$', 1), ''), 2, '0') AS cod_depto,
    departamento, codigo_etc, etc,
    TRY_CAST(regexp_extract(poblacion_5_16, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS poblacion_5_16,
    TRY_CAST(regexp_extract(translate(COLUMNS('^(tasa|cobertura)_.*'), ',%', '.'),
        '^ *[+-]?[0-9]+([.][0-9]+)? *$') AS DOUBLE) / 100 AS "\0",
    TRY_CAST(replace(regexp_extract(tamano_promedio_de_grupo, '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.') AS DOUBLE)
        AS tamano_promedio_de_grupo,
    TRY_CAST(regexp_extract(sedes_conectadas_a_internet, '^ *[+-]?[0-9]+ *$') AS BIGINT)
        AS sedes_conectadas_a_internet,
    TRY_CAST(regexp_extract(translate(COLUMNS('^(desercion|aprobacion|reprobacion|repitencia).*'), ',%', '.'),
        '^ *[+-]?[0-9]+([.][0-9]+)? *$') AS DOUBLE) / 100 AS "\0"
FROM education_stats
