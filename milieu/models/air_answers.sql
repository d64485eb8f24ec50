-- uses: checked_responses
SELECT *, CASE WHEN aqi <= 50 THEN 'green' WHEN aqi <= 100 THEN 'yellow'
             WHEN aqi <= 150 THEN 'orange' WHEN aqi > 150 THEN 'red' END AS band
FROM (
    SELECT batch_id, city, started_at, payload,
        trim(nullif(regexp_extract((payload->'$.data.aqi')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')::DOUBLE AS aqi
    FROM checked_responses
    WHERE feed = 'air' AND (payload->>'$.status') = 'ok' AND json_type(payload, '$.data') = 'OBJECT'
)
