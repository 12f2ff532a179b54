-- uses: typed_accesses
SELECT * EXCLUDE (copy_no) FROM typed_accesses WHERE num_accesos >= 0 AND velocidad_bajada > 0
