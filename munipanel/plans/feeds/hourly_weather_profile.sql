-- uses: newest_forecasts
SELECT
    hour(forecast_at)::INTEGER AS hour_utc, count(*) AS n_blocks, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity
FROM newest_forecasts
GROUP BY hour_utc
