-- uses: air_readings
SELECT station_id AS idx, city_name, city_url, latitude, longitude, aqi, dominent_pol,
    measurement_time
FROM air_readings
QUALIFY dt = max(dt) OVER (PARTITION BY station_id)
