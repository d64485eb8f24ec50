-- uses: weather_clean
SELECT * FROM weather_clean
