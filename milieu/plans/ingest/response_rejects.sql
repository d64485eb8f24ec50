-- uses: checked_responses
SELECT batch_id, feed, city, http_status, outcome AS reason
FROM checked_responses
WHERE outcome <> 'usable'
