-- uses: checked_responses
WITH timed AS (
    SELECT *, CASE WHEN finished_at >= started_at
        THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000 END AS latency
    FROM checked_responses
)
SELECT feed, date_trunc('hour', started_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (outcome = 'usable') AS usable,
    count(*) FILTER (http_status = 429) AS rate_limited, usable / requests AS success_rate,
    quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.95) AS p95_ms,
    max(latency) AS max_ms
FROM timed
GROUP BY feed, hour_start
