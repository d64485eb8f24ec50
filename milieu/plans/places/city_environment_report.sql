-- uses: air_answers, bundle_answers, commune_matches, dated_samples
WITH weather AS (
    SELECT city, avg(temperature) AS temperature_mean FROM bundle_answers GROUP BY city
), air AS (
    SELECT city, avg(aqi) AS aqi_mean, count(*) FILTER (aqi > 100) AS bad FROM air_answers
        GROUP BY city
), water AS (
    SELECT city, count(*) AS sampled, max(sample_date) AS last_sample_date,
        count(*) FILTER (plvconformitebacterio = 'N' OR plvconformitechimique = 'N') AS failed
    FROM dated_samples JOIN commune_matches ON commune = nomcommuneprinc
    GROUP BY city
)
SELECT ord, city, temperature_mean, aqi_mean,
    CASE WHEN aqi_mean <= 50 THEN 'green' WHEN aqi_mean <= 100 THEN 'yellow'
             WHEN aqi_mean <= 150 THEN 'orange' WHEN aqi_mean > 150 THEN 'red' END AS band,
    coalesce(bad, 0) AS bad_air_polls, coalesce(sampled, 0) AS water_rows,
    coalesce(failed, 0) AS water_failed, last_sample_date
FROM cities LEFT JOIN weather USING (city) LEFT JOIN air USING (city) LEFT JOIN water USING (city)
