-- uses: typed_persons
SELECT * FROM typed_persons WHERE cod_mpio IS NOT NULL AND grupo IN ('A', 'B', 'C', 'D')
