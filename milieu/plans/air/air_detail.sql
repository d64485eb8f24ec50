-- uses: dim_station, pollutants_long, forecast_long, attributions_long
SELECT s.*, i.pollutant AS iaqi_pollutant, i.value AS iaqi_value, f.pollutant AS forecast_pollutant,
    jour AS forecast_day, avg_value, max_value, min_value, source_name, source_url, source_logo
FROM dim_station s
JOIN (SELECT station_id AS idx, max(dt) AS dt FROM air_readings GROUP BY ALL) newest USING (idx)
LEFT JOIN pollutants_long i USING (idx, dt)
LEFT JOIN forecast_long f USING (idx, dt)
LEFT JOIN attributions_long USING (idx, dt)
