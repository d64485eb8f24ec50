-- uses: air_readings
SELECT station_id AS idx, dt, entry->>'$.name' AS source_name, entry->>'$.url' AS source_url,
    entry->>'$.logo' AS source_logo
FROM (SELECT *, unnest(payload->'$.data.attributions[*]') AS entry FROM air_readings)
