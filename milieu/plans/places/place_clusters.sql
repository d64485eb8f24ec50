-- uses: weather_readings
WITH RECURSIVE sightings AS (
    SELECT DISTINCT city_id, nullif(city_name, '') AS name, latitude, longitude
        FROM weather_readings
), links AS (
    SELECT a.city_id, b.city_id AS other FROM sightings a JOIN sightings b USING (name)
    UNION
    SELECT a.city_id, b.city_id FROM sightings a JOIN sightings b USING (latitude, longitude)
), reachable AS (
    SELECT city_id, city_id AS other FROM sightings
    UNION
    SELECT r.city_id, l.other FROM reachable r JOIN links l ON l.city_id = r.other
)
SELECT city_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY city_id
