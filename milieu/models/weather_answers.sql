-- uses: checked_responses
WITH nodes AS (
    SELECT batch_id, city, started_at, body, payload->>'$.weather[0].main' AS weather_main,
        payload->>'$.weather[0].description' AS weather_description,
        payload->'$.main.temp' AS temperature, payload->'$.main.feels_like' AS feels_like,
        payload->'$.main.humidity' AS humidity, payload->'$.main.pressure' AS pressure,
        payload->'$.wind.speed' AS wind_speed, payload->'$.wind.deg' AS wind_deg
    FROM checked_responses
    WHERE feed = 'weather' AND outcome = 'usable'
), numerals AS (
    SELECT batch_id, city, started_at, body, weather_main, weather_description,
        trim(nullif(regexp_extract(
            COLUMNS('temperature|feels_like|humidity|pressure|wind')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')
    FROM nodes
)
SELECT batch_id, city, started_at, body, weather_main, weather_description,
    COLUMNS('temperature|feels_like|wind_speed')::DOUBLE,
    TRY_CAST(TRY_CAST(COLUMNS('humidity|pressure|wind_deg') AS DECIMAL(38, 0)) AS BIGINT)
FROM numerals
