WITH requests AS (
    SELECT ord, city, unnest(['weather', 'air', 'pollution']) AS feed FROM cities
), recordings AS (
    SELECT * EXCLUDE (ord)
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY feed, city ORDER BY batch_id DESC) = 1
)
SELECT ord, city, feed, CASE WHEN r.error_text IS NULL THEN http_status END AS http_status,
    CASE WHEN r.error_text IS NULL THEN body END AS body,
    CASE WHEN batch_id IS NULL THEN 'no recording' ELSE r.error_text END AS error_text
FROM requests LEFT JOIN recordings r USING (feed, city)
