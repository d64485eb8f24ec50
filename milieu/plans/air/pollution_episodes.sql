-- uses: air_readings
WITH marked AS (
    SELECT station_id, dt, aqi,
        coalesce(lag(aqi) OVER series <= 100 OR dt - lag(dt) OVER series > 7200, true) AS opens
    FROM air_readings
    WHERE aqi IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY dt)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY station_id ORDER BY dt) AS episode
    FROM marked
    WHERE aqi > 100
)
SELECT station_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS readings,
    max(aqi) AS aqi_max, avg(aqi) AS aqi_mean
FROM numbered
GROUP BY station_id, episode
HAVING count(*) >= 3
