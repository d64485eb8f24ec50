-- uses: air_readings
SELECT station_id, dt, count(iaqi_pm25) OVER past AS pm25_count, avg(iaqi_pm25)
    OVER past AS pm25_mean,
    count(iaqi_pm10) OVER past AS pm10_count, avg(iaqi_pm10) OVER past AS pm10_mean
FROM air_readings
WINDOW past AS (PARTITION BY station_id ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
