-- uses: weather_payloads, air_payloads
WITH deliveries AS (
    SELECT 'weather' AS feed, city_id AS source_id, dt, temperature AS value, batch_id, pos
    FROM weather_payloads
    UNION ALL
    SELECT 'air', station_id, dt, aqi, batch_id, pos FROM air_payloads
)
SELECT feed, source_id, dt, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY batch_id, pos) AS earliest_value,
    last(value ORDER BY batch_id, pos) AS latest_value, max(value) - min(value) AS spread
FROM deliveries
WHERE source_id IS NOT NULL AND dt IS NOT NULL AND value IS NOT NULL
GROUP BY feed, source_id, dt
HAVING distinct_values > 1
