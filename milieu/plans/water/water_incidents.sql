-- uses: dated_samples
WITH days AS (
    SELECT cdreseau, sample_date,
        count(*) FILTER (plvconformitebacterio = 'N' OR plvconformitechimique = 'N') > 0 AS failed,
        count(*) FILTER (plvconformitebacterio = 'C' OR plvconformitechimique = 'C') > 0 AS passed
    FROM dated_samples
    WHERE cdreseau IS NOT NULL AND sample_date IS NOT NULL
    GROUP BY ALL
)
SELECT bad.cdreseau, min(bad.sample_date) AS start_date, max(bad.sample_date) AS last_failed_date,
    count(*) AS failing_days, good.sample_date AS cleared_date,
    (cleared_date - start_date)::INT AS days_to_clear
FROM (FROM days WHERE failed) bad
ASOF LEFT JOIN (FROM days WHERE passed AND NOT failed) good
    ON good.cdreseau = bad.cdreseau AND bad.sample_date < good.sample_date
GROUP BY bad.cdreseau, good.sample_date
