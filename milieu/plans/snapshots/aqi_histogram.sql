-- uses: air_answers
WITH known AS (
    SELECT (aqi * 1000000)::HUGEINT AS millionths FROM air_answers WHERE aqi IS NOT NULL
), span AS (
    SELECT CASE WHEN min(millionths) = max(millionths) THEN 500000 ELSE 0 END AS margin,
        min(millionths) - margin AS low, max(millionths) + margin - low AS width
    FROM known
    HAVING count(*) > 0
)
SELECT bin::INT AS bin, (low + bin * width / 10) / 1e6 AS bin_low,
    (low + (bin + 1) * width / 10) / 1e6 AS bin_high,
    (SELECT count(*) FROM known WHERE least(9, 10 * (millionths - low) // width) = bin) AS records
FROM (SELECT *, unnest(range(10)) AS bin FROM span)
