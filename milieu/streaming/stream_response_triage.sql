-- uses: checked_responses
SELECT time_bucket(INTERVAL 30 MINUTE, started_at) AS window_start, feed, outcome,
    count(*) AS responses
FROM checked_responses
GROUP BY ALL
