-- uses: air_payloads
SELECT station_id, dt, count(DISTINCT measurement_time) AS instants,
    min(measurement_time) AS first_instant, max(measurement_time) AS last_instant,
    last(measurement_time ORDER BY batch_id, pos) AS delivered_last
FROM air_payloads
WHERE station_id IS NOT NULL AND dt IS NOT NULL AND measurement_time IS NOT NULL
GROUP BY station_id, dt
HAVING instants > 1
