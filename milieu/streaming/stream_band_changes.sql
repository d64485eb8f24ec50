-- uses: air_answers
SELECT city, batch_id, aqi, lag(band) OVER polls AS previous_band, band,
    aqi > lag(aqi) OVER polls AS worsened
FROM air_answers
WHERE aqi IS NOT NULL
WINDOW polls AS (PARTITION BY city ORDER BY batch_id)
QUALIFY band <> previous_band
