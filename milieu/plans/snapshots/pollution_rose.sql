-- uses: air_answers, bundle_answers
SELECT city,
    CASE WHEN wind_speed < 0.5 THEN 'calm'
         ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
             [1 + round((wind_deg % 360 + 360) % 360 / 45)::INT] END AS sector,
    count(*) AS polls, avg(aqi) AS aqi_mean, count(*) FILTER (aqi > 100) AS bad_air_polls,
    avg(wind_speed) AS wind_mean
FROM air_answers JOIN bundle_answers USING (batch_id, city)
WHERE aqi IS NOT NULL AND sector IS NOT NULL
GROUP BY city, sector
