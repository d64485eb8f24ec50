-- uses: weather_payloads
SELECT * EXCLUDE (batch_id, pos)
FROM weather_payloads
QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY batch_id DESC, pos DESC) = 1
