-- uses: air_readings
WITH ranked AS (
    SELECT reading_date,
        row_number() OVER (PARTITION BY reading_date ORDER BY sum(aqi) / count(*) DESC, station_id)
            AS rank_no,
        station_id, avg(aqi) AS aqi_mean, count(*) AS readings
    FROM air_readings
    WHERE aqi IS NOT NULL
    GROUP BY reading_date, station_id
)
SELECT today.*, yesterday.rank_no AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.station_id = today.station_id AND yesterday.reading_date = today.reading_date - 1
WHERE today.rank_no <= 10
