-- uses: air_answers
SELECT city, aqi, band,
    CASE band WHEN 'green' THEN 'Bon' WHEN 'yellow' THEN 'Modéré' WHEN 'orange' THEN 'Mauvais'
        ELSE 'Très mauvais' END AS band_label,
    row_number() OVER (ORDER BY aqi, city) AS rank_no
FROM (FROM air_answers QUALIFY batch_id = max(batch_id) OVER (PARTITION BY city))
WHERE aqi IS NOT NULL
