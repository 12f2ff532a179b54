-- uses: silver_accesses
SELECT
    cod_mpio, ano,
    sum(num_accesos)::BIGINT AS total_accesos,
    count(DISTINCT proveedor) AS n_proveedores,
    round(avg(velocidad_bajada)::DECIMAL(38, 9), 2)::DOUBLE AS avg_velocidad_bajada,
    round(avg(velocidad_subida)::DECIMAL(38, 9), 2)::DOUBLE AS avg_velocidad_subida,
    count(DISTINCT tecnologia) AS n_tecnologias,
    sum(if(segmento = 'RESIDENCIAL', num_accesos, 0))::BIGINT AS accesos_residenciales,
    sum(if(segmento = 'CORPORATIVO', num_accesos, 0))::BIGINT AS accesos_corporativos
FROM silver_accesses
WHERE cod_mpio IS NOT NULL AND ano IS NOT NULL
GROUP BY cod_mpio, ano
