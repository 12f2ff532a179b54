-- uses: csv_records
SELECT
    file_id,
    nullif(fields[1], '') AS ano,
    nullif(fields[2], '') AS trimestre,
    nullif(fields[3], '') AS proveedor,
    nullif(fields[4], '') AS cod_departamento,
    nullif(fields[5], '') AS departamento,
    nullif(fields[6], '') AS cod_municipio,
    nullif(fields[7], '') AS municipio,
    nullif(fields[8], '') AS segmento,
    nullif(fields[9], '') AS tecnologia,
    nullif(fields[10], '') AS velocidad_bajada,
    nullif(fields[11], '') AS velocidad_subida,
    nullif(fields[12], '') AS no_de_accesos
FROM csv_records
WHERE dataset = 'accesses' AND record_no > 1
