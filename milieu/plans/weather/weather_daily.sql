-- uses: weather_readings
WITH days AS (
    SELECT *, dt_utc_plus2::DATE AS local_date,
        count(weather_main) OVER (PARTITION BY city_id, local_date, weather_main) AS times
    FROM weather_readings
)
SELECT city_id, local_date, count(*) AS readings, min(temperature) AS temperature_min,
    max(temperature) AS temperature_max, avg(temperature) AS temperature_mean,
    avg(humidity) AS humidity_mean, max(wind_speed) AS wind_max,
    count(*) FILTER (rain_1h > 0 OR rain_3h > 0) AS rainy_readings,
    first(weather_main ORDER BY times DESC, weather_main) AS main_condition
FROM days
GROUP BY city_id, local_date
