-- uses: typed_exams
SELECT * FROM typed_exams WHERE punt_global BETWEEN 1 AND 499
