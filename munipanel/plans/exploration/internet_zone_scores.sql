-- uses: silver_exams
SELECT
    fami_tieneinternet,
    count(*) FILTER (cole_area_ubicacion = 'URBANO') AS n_urbano,
    avg(punt_global) FILTER (cole_area_ubicacion = 'URBANO') AS avg_urbano,
    count(*) FILTER (cole_area_ubicacion = 'RURAL') AS n_rural,
    avg(punt_global) FILTER (cole_area_ubicacion = 'RURAL') AS avg_rural
FROM unnest(['SI', 'NO', 'SIN INFORMACION']) AS answers (fami_tieneinternet)
LEFT JOIN silver_exams USING (fami_tieneinternet)
GROUP BY fami_tieneinternet
