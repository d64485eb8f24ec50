-- uses: air_readings
WITH days AS (
    SELECT *, nullif(dominent_pol, '') AS pollutant,
        count(pollutant) OVER (PARTITION BY station_id, reading_date, pollutant) AS times
    FROM air_readings
)
SELECT station_id, reading_date, count(*) AS readings, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max,
    first(dt ORDER BY aqi DESC, dt) FILTER (aqi IS NOT NULL) AS peak_dt,
    count(*) FILTER (aqi <= 50) AS green, count(*) FILTER (aqi > 50 AND aqi <= 100) AS yellow,
    count(*) FILTER (aqi > 100 AND aqi <= 150) AS orange, count(*) FILTER (aqi > 150) AS red,
    first(pollutant ORDER BY times DESC, pollutant) AS top_pollutant
FROM days
GROUP BY station_id, reading_date
