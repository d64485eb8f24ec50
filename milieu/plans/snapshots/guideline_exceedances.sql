-- uses: checked_responses
WITH measured AS (
    SELECT city, date_trunc('hour', started_at) AS hour, component, guideline,
        trim(nullif(regexp_extract((payload->'$.list[0].components'->component)::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')::DOUBLE AS value
    FROM (
        SELECT *, unnest(['pm2_5', 'pm10', 'no2', 'so2', 'co']) AS component,
            unnest([15, 45, 25, 40, 4000])::DOUBLE AS guideline
        FROM checked_responses
        WHERE feed = 'pollution'
    )
)
SELECT city, hour::DATE AS day, component, count(*) AS hours, avg(mean) AS daily_mean, guideline
FROM (SELECT * EXCLUDE (value), avg(value) AS mean FROM measured WHERE value >= 0 GROUP BY ALL)
GROUP BY city, day, component, guideline
HAVING daily_mean > guideline
