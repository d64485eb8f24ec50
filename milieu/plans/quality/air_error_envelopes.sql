-- uses: raw_payloads
SELECT payload->>'$.status' AS status, coalesce(payload->>'$.message', 'Status not OK') AS message,
    CASE WHEN json_type(payload, '$.data') = 'VARCHAR' THEN payload->>'$.data' END AS detail,
    count(*) AS payloads, count(DISTINCT batch_id) AS batches, min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM raw_payloads
WHERE feed = 'air' AND status IS DISTINCT FROM 'ok'
GROUP BY ALL
