-- uses: checked_responses
WITH answers AS (
    SELECT batch_id, city, feed,
        trim(nullif(regexp_extract((payload->if(feed = 'air', '$.data.idx', '$.id'))::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''),
                '"')
            ::DECIMAL(38, 0)::BIGINT AS source_id,
        payload->>if(feed = 'air', '$.data.city.name', '$.name') AS source_name
    FROM checked_responses
    WHERE feed IN ('weather', 'air')
)
SELECT city, feed, source_id, last(source_name ORDER BY batch_id) AS source_name,
    count(*) AS responses, count(*) / sum(count(*)) OVER (PARTITION BY city, feed) AS share,
    row_number() OVER (PARTITION BY city, feed ORDER BY count(*) DESC, source_id) = 1 AS is_main
FROM answers
WHERE source_id IS NOT NULL
GROUP BY city, feed, source_id
