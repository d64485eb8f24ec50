-- uses: air_answers, weather_answers
WITH weather AS (
    SELECT city, arg_max(temperature, batch_id) AS temperature, max(batch_id) AS weather_batch_id
    FROM weather_answers w
    WHERE w.temperature IS NOT NULL
    GROUP BY city
), air AS (
    SELECT city, arg_max(aqi, batch_id) AS aqi, max(batch_id) AS air_batch_id,
        arg_max(band, batch_id) AS band
    FROM air_answers a
    WHERE a.aqi IS NOT NULL
    GROUP BY city
)
SELECT * FROM weather FULL JOIN air USING (city)
