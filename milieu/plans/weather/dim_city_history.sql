-- uses: weather_readings
WITH marked AS (
    SELECT *, to_json((city_name, country, latitude, longitude, timezone_offset)) AS attributes,
        attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY city_id ORDER BY dt) AS opens
    FROM weather_readings
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY city_id ORDER BY dt))::BIGINT AS version_no
    FROM marked
)
SELECT city_id, version_no, city_name, country, latitude, longitude, timezone_offset,
    min(dt_utc) AS valid_from,
    lead(min(dt_utc)) OVER (PARTITION BY city_id ORDER BY version_no) AS valid_to,
    count(*) AS readings
FROM numbered
GROUP BY city_id, version_no, city_name, country, latitude, longitude, timezone_offset
