-- uses: air_readings
SELECT station_id, dt AS last_dt, lead(dt) OVER (PARTITION BY station_id ORDER BY dt) AS next_dt,
    ceil((next_dt - dt) / 3600)::BIGINT - 1 AS missing_hours
FROM air_readings
QUALIFY next_dt - dt > 3600
