-- uses: raw_payloads
WITH RECURSIVE nodes AS (
    SELECT feed, batch_id, pos, ingested_at, '$' AS json_path, payload AS node FROM raw_payloads
    UNION ALL
    SELECT feed, batch_id, pos, ingested_at,
        json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(list_concat(node->'$.*', node->'$[*]'))
    FROM nodes
)
SELECT feed, json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
         WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(json_type(node)) END AS json_type,
    count(DISTINCT (batch_id, pos)) AS payloads, min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM nodes
WHERE len(json_keys(node)) + json_array_length(node) = 0
GROUP BY ALL
