-- uses: typed_accesses
SELECT
    cod_mpio, ano, trimestre,
    count(*) AS n_lines,
    sum(num_accesos)::BIGINT AS total_accesos,
    sum(if(segmento = 'RESIDENCIAL', num_accesos, 0))::BIGINT AS accesos_residenciales
FROM typed_accesses
WHERE copy_no = 1 AND num_accesos >= 0 AND velocidad_bajada > 0
    AND cod_mpio IS NOT NULL AND ano IS NOT NULL AND trimestre IS NOT NULL
GROUP BY cod_mpio, ano, trimestre
