-- uses: dated_samples
WITH days AS (
    SELECT DISTINCT cdreseau, sample_date
    FROM dated_samples
    WHERE cdreseau IS NOT NULL AND sample_date IS NOT NULL
), gaps AS (
    SELECT own.cdreseau, own.sample_date, min(later.sample_date) - own.sample_date AS gap
    FROM days own
    LEFT JOIN days later ON later.cdreseau = own.cdreseau AND later.sample_date > own.sample_date
    GROUP BY own.cdreseau, own.sample_date
)
SELECT cdreseau, count(*) AS sample_days, min(sample_date) AS first_date,
    max(sample_date) AS last_date, avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days,
    first(sample_date ORDER BY gap DESC, sample_date) FILTER (gap IS NOT NULL) AS longest_gap_start
FROM gaps
GROUP BY cdreseau
