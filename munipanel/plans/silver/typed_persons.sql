-- Every raw person row, typed.
SELECT
    lpad(nullif(regexp_extract(cod_mpio, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS cod_mpio,
    corte, hogar,
    upper(grupo) AS grupo,
    TRY_CAST(replace(regexp_extract(fex, '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.') AS DOUBLE) AS fex,
    TRY_CAST(regexp_extract(COLUMNS('^(zona|i[0-9]+)$'), '^ *[+-]?[0-9]+ *$') AS INTEGER) AS "\0"
FROM survey_persons
