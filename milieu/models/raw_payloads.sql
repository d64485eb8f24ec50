WITH batches AS (
    SELECT DISTINCT 'weather' AS feed, * FROM weather_raw
    UNION ALL
    SELECT DISTINCT 'air', * FROM air_raw
), lists AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN json_extract(raw_json, '$[*]') END AS payloads
    FROM batches
)
SELECT feed, batch_id, ingested_at, (generate_subscripts(payloads, 1) - 1)::INT AS pos,
    unnest(payloads) AS payload
FROM lists
