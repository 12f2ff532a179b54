WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM exam_api_pages
), pages AS (
    SELECT page_offset, json_extract(document, '$[*]') AS records
    FROM documents
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
    QUALIFY row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT
    page_offset, item_no,
    record ->> 'estu_consecutivo' AS estu_consecutivo,
    record ->> 'periodo' AS periodo,
    lpad(nullif(regexp_extract(record ->> 'cole_cod_mcpio_ubicacion', '^ *([0-9]{1,5}) *$', 1), ''), 5, '0')
        AS cod_mpio,
    translate(upper(record ->> 'cole_depto_ubicacion'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS cole_depto_ubicacion,
    translate(upper(record ->> 'cole_naturaleza'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS cole_naturaleza,
    translate(upper(record ->> 'fami_estratovivienda'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS fami_estratovivienda,
    translate(upper(record ->> 'fami_tieneinternet'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS fami_tieneinternet,
    TRY_CAST(regexp_extract(record ->> 'punt_global', '^ *[+-]?[0-9]+ *$') AS INTEGER) AS punt_global,
    TRY_CAST(replace(regexp_extract(record ->> 'punt_matematicas', '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.')
        AS DOUBLE) AS punt_matematicas,
    TRY_CAST(replace(regexp_extract(record ->> 'punt_ingles', '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.')
        AS DOUBLE) AS punt_ingles
FROM (
    SELECT page_offset, (generate_subscripts(records, 1) - 1)::INTEGER AS item_no, unnest(records) AS record FROM pages
)
