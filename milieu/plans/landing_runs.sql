SELECT DISTINCT feed, batch_id,
    CASE WHEN ingested_at < '2025-10-24' THEN 1
        WHEN ingested_at < '2025-10-26' THEN 2 ELSE 3 END AS run
FROM (SELECT 'weather' AS feed, * FROM weather_raw UNION ALL SELECT 'air', * FROM air_raw)
