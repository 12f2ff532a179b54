-- uses: newest_forecasts
SELECT
    city, forecast_at::DATE AS forecast_date, count(*) AS n_blocks,
    avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(humidity) AS avg_humidity, avg(rain_chance) AS avg_rain_chance
FROM newest_forecasts
GROUP BY city, forecast_date
