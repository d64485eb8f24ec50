-- uses: weather_nodes, weather_type_violations
WITH numerals AS (
    SELECT batch_id, pos, payload,
        json_extract_string(COLUMNS(* EXCLUDE (batch_id, pos, payload)), '$')
    FROM (FROM weather_nodes ANTI JOIN weather_type_violations USING (batch_id, pos))
), numbers AS (
    SELECT batch_id, pos, payload,
        COLUMNS('itude|temp|feels_like|wind_speed|rain')::DOUBLE,
        TRY_CAST(TRY_CAST(COLUMNS(['dt', 'weather_id', 'pressure', 'humidity', 'sea_level',
            'ground_level', 'visibility', 'wind_deg', 'cloudiness', 'sys_type', 'sys_id', 'sunrise',
            'sunset', 'timezone_offset', 'city_id', 'status_code']) AS DECIMAL(38, 0)) AS BIGINT)
    FROM numerals
)
SELECT dt, make_timestamp(dt * 1000000) AS dt_utc,
    timezone('Europe/Paris', to_timestamp(dt)) AS dt_utc_plus2, latitude, longitude, weather_id,
    payload->>'$.weather[0].main' AS weather_main,
    payload->>'$.weather[0].description' AS weather_description,
    payload->>'$.weather[0].icon' AS weather_icon,
    temperature, feels_like, temp_min, temp_max, pressure, humidity, sea_level, ground_level,
    visibility, wind_speed, wind_deg, rain_1h, rain_3h, cloudiness, sys_type, sys_id,
    payload->>'$.sys.country' AS country, make_timestamp(sunrise * 1000000) AS sunrise,
    make_timestamp(sunset * 1000000) AS sunset, timezone_offset, city_id,
    payload->>'$.name' AS city_name, status_code, payload->>'$.base' AS base_source, batch_id, pos
FROM numbers
