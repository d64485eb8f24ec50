-- uses: weather_readings
WITH measured AS (
    SELECT city_id, dt, temperature FROM weather_readings WHERE temperature IS NOT NULL
), hours AS (
    SELECT DISTINCT city_id, (dt // 3600 + unnest(range(-1, 8))) * 3600 AS second FROM measured
)
SELECT h.city_id, make_timestamp(second * 1000000) AS hour_utc,
    CASE WHEN a.dt = b.dt THEN a.temperature
         ELSE a.temperature + (b.temperature - a.temperature) * (second - a.dt) / (b.dt - a.dt)
    END AS temperature,
    a.dt <> b.dt AS interpolated
FROM hours h
ASOF JOIN measured a ON a.city_id = h.city_id AND second >= a.dt
ASOF JOIN measured b ON b.city_id = h.city_id AND second <= b.dt
WHERE b.dt - a.dt <= 21600
