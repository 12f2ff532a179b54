-- uses: newest_forecasts
SELECT
    city, count(*) AS n_blocks, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind, avg(rain_chance) AS avg_rain_chance,
    CASE WHEN avg_rain_chance IS NOT NULL
        THEN rank() OVER (ORDER BY round(avg(rain_chance), 9) DESC NULLS LAST) END::INTEGER AS rain_place
FROM newest_forecasts
GROUP BY city
