-- uses: air_readings
WITH series AS (
    SELECT station_id AS idx, dt, entry.key AS pollutant, entry.value->'$[*]' AS days
    FROM air_readings, json_each(payload->'$.data.forecast.daily') entry
    WHERE json_type(payload, '$.data.forecast.daily') = 'OBJECT'
), nodes AS (
    SELECT idx, dt, pollutant, pos, entry->>'$.day' AS day, entry->'$.avg' AS avg_value,
        entry->'$.max' AS max_value, entry->'$.min' AS min_value
    FROM (SELECT *, (generate_subscripts(days, 1) - 1)::INT AS pos, unnest(days) AS entry
        FROM series)
)
SELECT idx, dt, pollutant, pos,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS jour,
    trim(nullif(regexp_extract(COLUMNS('_value$')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')::DECIMAL(38, 0)::BIGINT
FROM nodes
