-- uses: air_payloads
WITH measurements AS (
    SELECT station_id, measurement_time, epoch(min(ingested_at) - measurement_time) AS delay,
        max(ingested_at) AS last_landed
    FROM air_payloads
    WHERE station_id IS NOT NULL AND measurement_time IS NOT NULL
    GROUP BY station_id, measurement_time
)
SELECT station_id, count(*) AS measurements, median(delay) AS median_delay, max(delay) AS max_delay,
    max(measurement_time) AS newest, epoch(max(last_landed) - newest) AS age_seconds
FROM measurements
GROUP BY station_id
