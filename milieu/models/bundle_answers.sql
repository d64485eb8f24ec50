-- uses: pollution_bundles
SELECT w.*, timestamp,
    trim(nullif(regexp_extract((air_pollution->'$.list[0].main.aqi')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''),
                '"')
            ::DECIMAL(38, 0)::BIGINT AS aqi_openweather,
    trim(nullif(regexp_extract((air_pollution->'$.list[0].components.pm2_5')::VARCHAR,
            '^(-?[0-9][-+.0-9eE]*|"-?[0-9]+([.][0-9]+)?")$'), ''), '"')::DOUBLE AS component_pm2_5
FROM pollution_bundles JOIN weather_answers w USING (batch_id, city)
