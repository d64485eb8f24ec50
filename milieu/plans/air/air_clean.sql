-- uses: air_current
SELECT * EXCLUDE (measurement_time, latitude, longitude, payload) FROM air_current
