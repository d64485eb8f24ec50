-- uses: air_answers
SELECT city, date_trunc('hour', started_at) - to_hours(back) AS window_start, count(*) AS records,
    avg(aqi) AS aqi_mean, max(aqi) AS aqi_max, count(*) FILTER (aqi > 100) AS bad_records
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM air_answers WHERE aqi IS NOT NULL)
GROUP BY ALL
