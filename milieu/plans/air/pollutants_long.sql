-- uses: air_readings
SELECT station_id AS idx, dt, entry.key AS pollutant,
    trim(nullif(regexp_extract((entry.value->'$.v')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')::DOUBLE AS value
FROM air_readings, json_each(payload->'$.data.iaqi') entry
WHERE json_type(payload, '$.data.iaqi') = 'OBJECT'
