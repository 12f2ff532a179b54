-- uses: silver_exams
SELECT
    subject,
    count(score) FILTER (tiene_computador_bin = 0) AS n_without,
    count(score) FILTER (tiene_computador_bin = 1) AS n_with,
    avg(score) FILTER (tiene_computador_bin = 0) AS avg_without,
    avg(score) FILTER (tiene_computador_bin = 1) AS avg_with,
    avg_with - avg_without AS gap
FROM unnest(['punt_lectura_critica', 'punt_matematicas', 'punt_c_naturales', 'punt_sociales_ciudadanas', 'punt_ingles'])
    AS listed (subject)
LEFT JOIN (FROM silver_exams UNPIVOT (score FOR subject IN (COLUMNS('^punt_[^g]')))) USING (subject)
GROUP BY subject
