-- uses: air_payloads, landing_runs
SELECT p.* EXCLUDE (measurement_time, latitude, longitude, batch_id, pos, ingested_at, payload),
    run AS load_run
FROM air_payloads p JOIN landing_runs r ON r.batch_id = p.batch_id AND feed = 'air'
QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY run, p.batch_id DESC, pos DESC) = 1
