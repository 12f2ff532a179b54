-- uses: typed_education
SELECT * FROM typed_education WHERE ano IS NOT NULL AND cod_mpio IS NOT NULL AND poblacion_5_16 > 0
