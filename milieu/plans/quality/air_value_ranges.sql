-- uses: air_clean
SELECT column_name, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
    avg(value) AS mean_value
FROM air_clean UNPIVOT (value FOR column_name IN (COLUMNS('^(station_id|dt|aqi|lat|lon|iaqi_.*)$')))
GROUP BY column_name
