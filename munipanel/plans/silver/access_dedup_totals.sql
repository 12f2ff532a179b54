-- uses: typed_accesses
SELECT
    cod_mpio, ano,
    count(*) AS n_rows,
    count(*) FILTER (copy_no = 1) AS n_unique,
    sum(num_accesos)::BIGINT AS total_accesos,
    (sum(num_accesos) FILTER (copy_no = 1))::BIGINT AS unique_accesos,
    (total_accesos - unique_accesos) / nullif(unique_accesos, 0) AS inflation
FROM typed_accesses
WHERE num_accesos >= 0 AND velocidad_bajada > 0 AND cod_mpio IS NOT NULL AND ano IS NOT NULL
GROUP BY cod_mpio, ano
