-- uses: air_answers, bundle_answers
WITH pairs AS (
    SELECT city, aqi, temperature AS corr_temperature, humidity AS corr_humidity,
        wind_speed AS corr_wind
    FROM air_answers JOIN bundle_answers USING (batch_id, city)
    WHERE aqi IS NOT NULL
)
SELECT city, count(*) AS pairs,
    CASE WHEN count(COLUMNS('^corr_')) >= 3 THEN nullif(corr(aqi, COLUMNS('^corr_')), 'NaN') END
FROM pairs
GROUP BY city
