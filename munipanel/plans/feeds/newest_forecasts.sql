-- uses: forecast_load
SELECT city, forecast_at, response_id, fetched_at, temp, humidity, wind_speed, rain_chance, sky
FROM forecast_load
WHERE forecast_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, forecast_at ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
