-- uses: silver_exams
SELECT estu_consecutivo, ano, cod_mpio, punt_global, rango_punt_global
FROM silver_exams
WHERE ('0x' || md5('42|' || estu_consecutivo)[:8])::BIGINT % 100 < 10
