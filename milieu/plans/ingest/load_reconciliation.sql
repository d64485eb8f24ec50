WITH batches AS (
    SELECT 'weather_raw' AS table_name, batch_id, count(*) AS copies FROM weather_raw GROUP BY ALL
    UNION ALL
    SELECT 'air_raw', batch_id, count(*) FROM air_raw GROUP BY ALL
), entered AS (
    SELECT table_name, batch_id, count(*) AS entries
    FROM load_log
    WHERE table_name IN ('weather_raw', 'air_raw') AND batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, batch_id, coalesce(copies, 0) AS stored_rows,
    coalesce(entries, 0) AS log_entries,
    CASE WHEN copies IS NULL THEN 'lost' WHEN entries IS NULL THEN 'unlogged'
         WHEN copies > 1 THEN 'stored_twice' ELSE 'logged_twice' END AS finding
FROM batches FULL JOIN entered USING (table_name, batch_id)
WHERE stored_rows <> 1 OR log_entries <> 1
