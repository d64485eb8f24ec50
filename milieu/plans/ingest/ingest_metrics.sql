-- uses: checked_responses
SELECT batch_id, feed, (failure IS NULL AND run.finished_at IS NOT NULL)::INT AS status,
    epoch(run.finished_at - run.started_at) AS duration_seconds,
    count(*) FILTER (outcome = 'usable') AS api_requests,
    count(*) FILTER (outcome <> 'usable') AS failed_requests
FROM (SELECT DISTINCT * FROM poll_runs) run LEFT JOIN checked_responses USING (batch_id, feed)
GROUP BY ALL
