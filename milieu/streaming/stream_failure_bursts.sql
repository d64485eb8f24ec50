-- uses: checked_responses
WITH marked AS (
    SELECT *, coalesce(started_at - lag(started_at)
        OVER (PARTITION BY feed, city ORDER BY started_at)
        > INTERVAL 45 MINUTE, true) AS opens
    FROM checked_responses
    WHERE outcome <> 'usable'
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY feed, city ORDER BY started_at) AS burst
        FROM marked
)
SELECT feed, city, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS failures,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM numbered
GROUP BY feed, city, burst
HAVING failures >= 2
