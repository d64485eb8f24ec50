-- uses: raw_payloads
WITH nodes AS (
    SELECT batch_id, pos, ingested_at, payload,
        payload->'$.data.idx' AS station_id,
        payload->'$.data.time.v' AS dt,
        payload->'$.data.aqi' AS aqi,
        payload->'$.data.city.geo[0]' AS lat,
        payload->'$.data.city.geo[1]' AS lon,
        payload->'$.data.iaqi.co.v' AS iaqi_co,
        payload->'$.data.iaqi.no2.v' AS iaqi_no2,
        payload->'$.data.iaqi.o3.v' AS iaqi_o3,
        payload->'$.data.iaqi.pm10.v' AS iaqi_pm10,
        payload->'$.data.iaqi.pm25.v' AS iaqi_pm25,
        payload->'$.data.iaqi.so2.v' AS iaqi_so2,
        payload->'$.data.iaqi.t.v' AS iaqi_temp,
        payload->'$.data.iaqi.h.v' AS iaqi_humidity,
        payload->'$.data.iaqi.p.v' AS iaqi_pressure,
        payload->'$.data.iaqi.w.v' AS iaqi_wind,
        payload->'$.data.iaqi.wg.v' AS iaqi_wind_gust
    FROM raw_payloads
    WHERE feed = 'air'
), numerals AS (
    SELECT batch_id, pos, ingested_at, payload,
        trim(nullif(regexp_extract(COLUMNS('^(station_id|dt|aqi|lat|lon|iaqi_.*)$')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')
    FROM nodes
), numbers AS (
    SELECT batch_id, pos, ingested_at, payload, lat::DOUBLE AS latitude, lon::DOUBLE AS longitude,
        TRY_CAST(TRY_CAST(COLUMNS('^(station_id|dt|aqi|lat|lon|iaqi_.*)$') AS DECIMAL(38, 0))
            AS BIGINT)
    FROM numerals
)
SELECT station_id, dt, make_timestamp(dt * 1000000) AS dt_utc,
    timezone('Europe/Paris', to_timestamp(dt)) AS dt_paris, payload->>'$.status' AS status, aqi,
    payload->>'$.data.dominentpol' AS dominent_pol, payload->>'$.data.city.name' AS city_name,
    payload->>'$.data.city.url' AS city_url, payload->>'$.data.city.location' AS city_location,
    lat, lon, COLUMNS('^iaqi_'), payload->>'$.data.time.s' AS time_str,
    payload->>'$.data.time.tz' AS tz_offset, payload->>'$.data.time.iso' AS time_iso,
    CASE WHEN regexp_matches(time_iso, ':[0-9.]+(Z|[+-][0-9:]+)$')
         THEN timezone('UTC', TRY_CAST(time_iso AS TIMESTAMPTZ)) END AS measurement_time,
    latitude, longitude, batch_id, pos, ingested_at, payload
FROM numbers
