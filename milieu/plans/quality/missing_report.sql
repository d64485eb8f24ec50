-- uses: weather_clean, air_clean
WITH cells AS (
    SELECT 'weather_clean' AS table_name, *
    FROM (SELECT COLUMNS(*) IS NULL FROM weather_clean)
        UNPIVOT (gap FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'air_clean', *
    FROM (SELECT COLUMNS(*) IS NULL FROM air_clean) UNPIVOT (gap FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) FILTER (gap) AS missing,
    100 * missing / count(*) AS missing_pct,
    (row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name))::INT AS rank_no
FROM cells
GROUP BY table_name, column_name
HAVING missing > 0
