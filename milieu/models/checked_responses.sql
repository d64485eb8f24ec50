SELECT DISTINCT *,
    CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'request_failed'
         WHEN http_status >= 400 THEN 'http_error'
         WHEN json_valid(body) THEN 'usable'
         ELSE 'invalid_json' END AS outcome,
    CASE WHEN outcome = 'usable' THEN body::JSON END AS payload
FROM api_responses
