-- uses: pollutants_long, forecast_long
WITH issues AS (
    SELECT station_id AS idx, reading_date AS issued, max(dt) AS dt FROM air_readings GROUP BY ALL
), observed AS (
    SELECT idx, pollutant, make_timestamp(dt * 1000000)::DATE AS jour, avg(value) AS observed
    FROM pollutants_long
    GROUP BY ALL
)
SELECT pollutant, (jour - issued)::INT AS lead_days, count(*) AS forecasts,
    avg(avg_value - observed) AS bias, avg(abs(avg_value - observed)) AS mae,
    sqrt(avg(pow(avg_value - observed, 2))) AS rmse
FROM forecast_long JOIN issues USING (idx, dt) JOIN observed o USING (idx, pollutant, jour)
WHERE jour >= issued AND avg_value IS NOT NULL AND observed IS NOT NULL
GROUP BY ALL
