-- Every raw report line, typed. copy_no numbers the lines that are equal in all raw columns.
SELECT
    TRY_CAST(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS ano,
    TRY_CAST(regexp_extract(trimestre, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS trimestre,
    translate(upper(proveedor), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS proveedor,
    lpad(nullif(regexp_extract(cod_departamento, '^ *([0-9]{1,2}) *$', 1), ''), 2, '0') AS cod_depto,
    translate(upper(departamento), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS departamento,
    lpad(nullif(regexp_extract(cod_municipio, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS cod_mpio,
    translate(upper(municipio), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS municipio,
    upper(segmento) AS segmento,
    translate(upper(tecnologia), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS tecnologia,
    TRY_CAST(replace(regexp_extract(COLUMNS('^velocidad_.*'), '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.') AS DOUBLE)
        AS "\0",
    TRY_CAST(regexp_extract(no_de_accesos, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS num_accesos,
    copy_no
FROM (SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM internet_accesses AS line)
