-- uses: air_readings
WITH RECURSIVE passes AS (
    SELECT station_id, 0 AS pass, list(iaqi_pm25::HUGEINT) AS kept
    FROM air_readings
    WHERE iaqi_pm25 IS NOT NULL
    GROUP BY station_id
    UNION ALL
    SELECT station_id, pass + 1, inliers
    FROM (
        SELECT *, [v FOR v IN kept
            IF (n * v - total) * (n * v - total) * (n - 1) <= 9 * n * (n * squares - total * total)
        ] AS inliers
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS total,
                list_sum([v * v FOR v IN kept]) AS squares
            FROM passes
        )
    )
    WHERE len(inliers) < n
)
SELECT station_id, min(len(kept)) AS kept, max(len(kept)) - min(len(kept)) AS removed,
    max(pass) AS rounds, list_avg(arg_max(kept, pass)) AS baseline_mean,
    list_stddev_samp(arg_max(kept, pass)) AS baseline_std
FROM passes
GROUP BY station_id
