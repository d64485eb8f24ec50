-- uses: air_answers, bundle_answers
SELECT band, aqi_openweather, count(*) AS pairs, count(DISTINCT city) AS city_count,
    count(*) / sum(count(*)) OVER (PARTITION BY band) AS share, avg(component_pm2_5) AS pm2_5_mean
FROM air_answers JOIN bundle_answers USING (batch_id, city)
WHERE aqi IS NOT NULL AND aqi_openweather IS NOT NULL
GROUP BY band, aqi_openweather
