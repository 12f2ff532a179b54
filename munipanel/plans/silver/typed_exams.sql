-- Every raw exam row, typed.
SELECT
    periodo,
    CAST(nullif(regexp_extract(periodo, '^[0-9]{4}'), '') AS INTEGER) AS ano,
    estu_consecutivo,
    lpad(nullif(regexp_extract(cole_cod_depto_ubicacion, '^ *([0-9]{1,2}) *$', 1), ''), 2, '0') AS cod_depto,
    lpad(nullif(regexp_extract(cole_cod_mcpio_ubicacion, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS cod_mpio,
    translate(upper(COLUMNS('^cole_(depto|mcpio)_ubicacion$')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS "\0",
    cole_area_ubicacion, cole_bilingue, cole_calendario, cole_caracter, cole_naturaleza, cole_jornada,
    cole_genero, estu_genero, fami_estratovivienda,
    coalesce(upper(fami_tieneinternet), 'SIN INFORMACION') AS fami_tieneinternet,
    coalesce(upper(fami_tienecomputador), 'SIN INFORMACION') AS fami_tienecomputador,
    CASE WHEN upper(fami_tieneinternet) = 'SI' THEN 1 ELSE 0 END AS tiene_internet_bin,
    CASE WHEN upper(fami_tienecomputador) = 'SI' THEN 1 ELSE 0 END AS tiene_computador_bin,
    score AS punt_global,
    CASE WHEN score < 200 THEN 'BAJO' WHEN score < 300 THEN 'MEDIO' WHEN score >= 300 THEN 'ALTO' END
        AS rango_punt_global,
    TRY_CAST(replace(regexp_extract(COLUMNS('^punt_[^g].*'), '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.') AS DOUBLE)
        AS "\0"
FROM (SELECT *, TRY_CAST(regexp_extract(punt_global, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS score FROM exam_results)
