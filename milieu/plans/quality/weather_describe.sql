-- uses: weather_clean
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (dt_utc, dt_utc_plus2, weather_main, weather_description, weather_icon,
        country, sunrise, sunset, city_name, base_source))::DOUBLE
    FROM weather_clean
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (FROM numbers UNION ALL BY NAME SELECT NULL AS dt)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
