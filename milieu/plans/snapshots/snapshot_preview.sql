-- uses: air_answers, bundle_answers
WITH collected AS (
    SELECT 'aqicn' AS source, batch_id, city,
        strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, aqi AS measure
    FROM air_answers
    UNION ALL
    SELECT 'openweather', batch_id, city, timestamp, temperature FROM bundle_answers
)
SELECT source,
    (row_number() OVER (PARTITION BY source ORDER BY batch_id, ord NULLS LAST, city))::INT
        AS row_no,
    batch_id, city, timestamp, measure, count(*) OVER (PARTITION BY source) AS total_rows
FROM collected LEFT JOIN cities USING (city)
QUALIFY row_no <= 5
