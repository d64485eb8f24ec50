-- uses: weather_clean, air_clean, dated_samples
WITH verdicts AS (
    SELECT 'weather_clean' AS table_name, unnest(map_entries(MAP {
        'has_key': city_id IS NULL OR dt IS NULL,
        'has_name': city_name IS NULL OR city_name = '',
        'position_on_earth': abs(latitude) > 90 OR abs(longitude) > 180,
        'temperature_in_celsius': temperature < -90 OR temperature > 60,
        'temperature_within_extremes': temperature < temp_min OR temperature > temp_max,
        'humidity_in_percent': humidity < 0 OR humidity > 100,
        'pressure_in_hpa': pressure < 850 OR pressure > 1100,
        'wind_possible': wind_speed < 0 OR wind_deg < 0 OR wind_deg > 360,
        'sunrise_before_sunset': sunrise >= sunset
    })) AS broken
    FROM weather_clean
    UNION ALL
    SELECT 'air_clean', unnest(map_entries(MAP {
        'has_key': station_id IS NULL OR dt IS NULL,
        'has_index': aqi IS NULL,
        'position_on_earth': abs(lat) > 90 OR abs(lon) > 180,
        'index_on_scale': aqi < 0 OR aqi > 500,
        'index_covers_pollutants':
            aqi < list_max([iaqi_co, iaqi_no2, iaqi_o3, iaqi_pm10, iaqi_pm25, iaqi_so2]),
        'humidity_in_percent': iaqi_humidity < 0 OR iaqi_humidity > 100,
        'pressure_in_hpa': iaqi_pressure < 850 OR iaqi_pressure > 1100
    }))
    FROM air_clean
    UNION ALL
    SELECT 'water_samples', unnest(map_entries(MAP {
        'has_key': referenceprel IS NULL OR cdreseau IS NULL,
        'has_name': nomcommuneprinc IS NULL OR trim(nomcommuneprinc, ' ') = '',
        'has_valid_date': sample_date IS NULL,
        'verdicts_known': list_bool_or(list_transform(
            [plvconformitebacterio, plvconformitechimique,
             plvconformitereferencebact, plvconformitereferencechim],
            lambda code: NOT regexp_full_match(code, '[CNSD]')))
    }))
    FROM dated_samples
)
SELECT table_name, broken.key AS rule, count(*) AS row_count,
    count(*) FILTER (broken.value) AS violations, 100 * violations / row_count AS violation_pct
FROM verdicts
GROUP BY 1, 2
