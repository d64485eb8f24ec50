-- uses: dim_station
WITH RECURSIVE polluted AS (
    SELECT reading_date, station_id, s.latitude, s.longitude, max(r.aqi) AS aqi_max
    FROM air_readings r JOIN dim_station s ON idx = station_id
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    GROUP BY ALL
    HAVING aqi_max > 100
), links AS (
    SELECT reading_date, a.station_id, b.station_id AS other
    FROM polluted a JOIN polluted b USING (reading_date)
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 10
), reachable AS (
    SELECT reading_date, station_id, aqi_max, station_id AS other FROM polluted
    UNION
    SELECT r.reading_date, r.station_id, aqi_max, l.other
    FROM reachable r JOIN links l ON l.reading_date = r.reading_date AND l.station_id = r.other
)
SELECT reading_date, station_id, aqi_max, min(other) AS zone_id, count(*) AS zone_size
FROM reachable
GROUP BY ALL
