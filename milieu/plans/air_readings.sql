-- uses: air_current
SELECT *, dt_utc::DATE AS reading_date
FROM air_current
WHERE station_id IS NOT NULL AND dt IS NOT NULL
