-- uses: checked_responses
SELECT wanted.ord, city, feed, count(batch_id) AS requests,
    count(*) FILTER (outcome = 'usable') AS usable,
    max(started_at) FILTER (outcome = 'usable') AS last_usable_at,
    CASE WHEN requests = 0 THEN 'never_polled' WHEN usable = 0 THEN 'never_answered'
         WHEN last(outcome ORDER BY batch_id) = 'usable' THEN 'answering'
         ELSE 'failing' END AS state
FROM (SELECT ord, city, unnest(['weather', 'air', 'pollution']) AS feed FROM cities) wanted
LEFT JOIN checked_responses USING (city, feed)
GROUP BY wanted.ord, city, feed
