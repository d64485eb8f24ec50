-- uses: raw_payloads
SELECT batch_id, pos, payload,
    payload->'$.dt' AS dt,
    payload->'$.coord.lat' AS latitude,
    payload->'$.coord.lon' AS longitude,
    payload->'$.weather[0].id' AS weather_id,
    payload->'$.main.temp' AS temperature,
    payload->'$.main.feels_like' AS feels_like,
    payload->'$.main.temp_min' AS temp_min,
    payload->'$.main.temp_max' AS temp_max,
    payload->'$.main.pressure' AS pressure,
    payload->'$.main.humidity' AS humidity,
    payload->'$.main.sea_level' AS sea_level,
    payload->'$.main.grnd_level' AS ground_level,
    payload->'$.visibility' AS visibility,
    payload->'$.wind.speed' AS wind_speed,
    payload->'$.wind.deg' AS wind_deg,
    payload->'$.rain."1h"' AS rain_1h,
    payload->'$.rain."3h"' AS rain_3h,
    payload->'$.clouds.all' AS cloudiness,
    payload->'$.sys.type' AS sys_type,
    payload->'$.sys.id' AS sys_id,
    payload->'$.sys.sunrise' AS sunrise,
    payload->'$.sys.sunset' AS sunset,
    payload->'$.timezone' AS timezone_offset,
    payload->'$.id' AS city_id,
    payload->'$.cod' AS status_code
FROM raw_payloads
WHERE feed = 'weather'
