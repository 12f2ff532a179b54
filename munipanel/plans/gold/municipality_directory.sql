-- uses: silver_exams, silver_accesses, silver_survey, silver_education
WITH mentions AS (
    SELECT 'exams' AS source, cod_mpio, cole_mcpio_ubicacion AS town, cole_depto_ubicacion AS region, 0 AS persons
    FROM silver_exams
    UNION ALL SELECT 'accesses', cod_mpio, municipio, departamento, 0 FROM silver_accesses
    UNION ALL SELECT 'survey', cod_mpio, NULL, NULL, n_personas FROM silver_survey
    UNION ALL SELECT
        'education', cod_mpio, translate(upper(municipio), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'),
        translate(upper(departamento), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), 0
    FROM silver_education
), counted AS (
    SELECT
        *, count(*) OVER (PARTITION BY cod_mpio, town) AS town_uses,
        count(*) OVER (PARTITION BY cod_mpio, region) AS region_uses
    FROM mentions
    WHERE cod_mpio IS NOT NULL
), codes AS (
    SELECT
        cod_mpio,
        first(town ORDER BY town_uses DESC, town) FILTER (town IS NOT NULL) AS municipio,
        first(region ORDER BY region_uses DESC, region) FILTER (region IS NOT NULL) AS departamento,
        count(DISTINCT town) AS n_names,
        count(*) FILTER (source = 'exams') AS n_exams,
        count(*) FILTER (source = 'accesses') AS n_access_rows,
        count(*) FILTER (source = 'education') AS n_education_rows,
        sum(persons)::BIGINT AS n_personas
    FROM counted
    GROUP BY cod_mpio
)
SELECT
    cod_mpio, municipio, departamento, n_names,
    EXISTS (FROM codes AS other WHERE other.municipio = codes.municipio AND other.cod_mpio <> codes.cod_mpio)
        AS has_namesake,
    n_exams, n_access_rows, n_education_rows, n_personas
FROM codes
