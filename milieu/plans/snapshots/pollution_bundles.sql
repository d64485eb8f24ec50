-- uses: checked_responses, weather_answers
SELECT batch_id, 'openweather' AS source, city,
    strftime(greatest(w.started_at, p.started_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
    {'lat': lat, 'lon': lon} AS coordinates, p.body AS air_pollution, w.body AS weather
FROM weather_answers w
JOIN checked_responses p USING (batch_id, city)
LEFT JOIN cities USING (city)
WHERE feed = 'pollution' AND outcome = 'usable'
