-- uses: weather_readings
SELECT city_id, city_name, country, latitude, longitude, timezone_offset
FROM weather_readings
QUALIFY dt = max(dt) OVER (PARTITION BY city_id)
