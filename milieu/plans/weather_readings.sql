-- uses: weather_clean
SELECT * FROM weather_clean WHERE city_id IS NOT NULL AND dt IS NOT NULL
