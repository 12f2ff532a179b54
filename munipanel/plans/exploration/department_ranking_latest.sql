-- uses: latest_panel
SELECT
    departamento, ano,
    count(*) AS n_municipios, sum(n_estudiantes)::BIGINT AS n_estudiantes,
    avg(avg_punt_global) AS avg_punt, avg(pct_internet) AS avg_pct_internet,
    (rank() OVER (ORDER BY round(avg(avg_punt_global), 9) DESC))::INTEGER AS place
FROM latest_panel
WHERE departamento IS NOT NULL
GROUP BY departamento, ano
