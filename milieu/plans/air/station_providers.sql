-- uses: attributions_long
SELECT idx, source_name, source_url, source_logo, count(DISTINCT dt) AS readings,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM attributions_long
GROUP BY ALL
