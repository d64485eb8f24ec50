-- uses: air_payloads
SELECT * EXCLUDE (batch_id, pos, ingested_at)
FROM air_payloads
QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY batch_id DESC, pos DESC) = 1
