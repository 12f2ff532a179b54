-- uses: raw_values
WITH watched (table_name, column_name, kind) AS (
    VALUES
        ('exam_results', 'punt_global', 'int'),
        ('exam_results', 'punt_matematicas', 'decimal'),
        ('exam_results', 'punt_ingles', 'decimal'),
        ('exam_results', 'cole_cod_mcpio_ubicacion', 'code'),
        ('internet_accesses', 'no_de_accesos', 'bigint'),
        ('internet_accesses', 'velocidad_bajada', 'decimal'),
        ('internet_accesses', 'velocidad_subida', 'decimal'),
        ('internet_accesses', 'cod_municipio', 'code'),
        ('survey_persons', 'fex', 'decimal'),
        ('survey_persons', 'cod_mpio', 'code'),
        ('education_stats', 'poblacion_5_16', 'bigint'),
        ('education_stats', 'cobertura_neta', 'percent'),
        ('education_stats', 'desercion', 'percent')
), outcomes AS (
    SELECT
        table_name, column_name, text,
        count(raw_values.table_name) AS n,
        CASE
            WHEN text IS NULL OR regexp_full_match(text, ' *|NULL') THEN 'missing'
            WHEN CASE kind
                WHEN 'int' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?[0-9]+ *$') AS INTEGER) IS NOT NULL
                WHEN 'bigint' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?[0-9]+ *$') AS BIGINT) IS NOT NULL
                WHEN 'decimal' THEN regexp_full_match(text, ' *[+-]?[0-9]+([.,][0-9]+)? *')
                WHEN 'percent' THEN regexp_full_match(replace(text, '%', ''), ' *[+-]?[0-9]+([.,][0-9]+)? *')
                WHEN 'code' THEN regexp_full_match(text, ' *[0-9]{1,5} *')
            END THEN 'parsed'
            ELSE 'rejected'
        END AS outcome
    FROM watched LEFT JOIN raw_values USING (table_name, column_name)
    GROUP BY table_name, column_name, kind, text
)
SELECT
    table_name, column_name,
    sum(if(outcome = 'missing', n, 0))::BIGINT AS n_missing,
    sum(if(outcome = 'parsed', n, 0))::BIGINT AS n_parsed,
    sum(if(outcome = 'rejected', n, 0))::BIGINT AS n_rejected,
    first(text ORDER BY n DESC, text) FILTER (outcome = 'rejected') AS top_reject
FROM outcomes
GROUP BY table_name, column_name
