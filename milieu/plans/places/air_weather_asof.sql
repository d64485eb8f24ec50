-- uses: dim_station, dim_city
WITH nearest AS (
    SELECT idx AS station_id, city_id,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(c.latitude))
            * pow(sin(radians(c.longitude - s.longitude) / 2), 2)))) AS distance_km
    FROM dim_station s JOIN dim_city c ON c.latitude BETWEEN s.latitude - 0.1 AND s.latitude + 0.1
    WHERE s.longitude IS NOT NULL AND c.longitude IS NOT NULL AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY idx ORDER BY distance_km, city_id) = 1
)
SELECT station_id, a.dt, aqi, n.city_id, w.dt AS weather_dt, temperature, humidity, wind_speed
FROM air_readings a
LEFT JOIN nearest n USING (station_id)
LEFT JOIN weather_readings w
    ON w.city_id = n.city_id AND epoch(measurement_time) BETWEEN w.dt AND w.dt + 7200
QUALIFY row_number() OVER (PARTITION BY station_id, a.dt ORDER BY w.dt DESC) = 1
