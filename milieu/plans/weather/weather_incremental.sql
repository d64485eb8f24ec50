-- uses: weather_payloads, landing_runs
SELECT p.* EXCLUDE (batch_id, pos), run AS load_run
FROM weather_payloads p JOIN landing_runs r ON r.batch_id = p.batch_id AND feed = 'weather'
QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY run, p.batch_id DESC, pos DESC) = 1
