-- uses: air_answers, weather_answers
SELECT a.batch_id, a.city, a.started_at, aqi, w.city IS NOT NULL AS has_weather, temperature,
    wind_speed
FROM air_answers a
LEFT JOIN weather_answers w ON w.batch_id = a.batch_id AND w.city = a.city
    AND abs(epoch_us(w.started_at) - epoch_us(a.started_at)) <= 600000000
