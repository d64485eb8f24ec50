-- uses: dim_station
WITH in_range AS (
    SELECT ord, idx, aqi,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(latitude))
            * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km
    FROM cities JOIN dim_station ON latitude BETWEEN lat - 0.1 AND lat + 0.1
    WHERE longitude IS NOT NULL AND distance_km <= 10
)
SELECT ord, city, idx AS station_id, distance_km, aqi,
    count(idx) OVER (PARTITION BY ord) AS stations_in_range
FROM cities LEFT JOIN in_range USING (ord)
QUALIFY row_number() OVER (PARTITION BY ord ORDER BY distance_km, idx) = 1
