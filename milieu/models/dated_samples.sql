SELECT *,
    CASE WHEN regexp_full_match(dateprel, '\d{4}-\d\d-\d\d') AND dateprel >= '0001'
         THEN TRY_CAST(dateprel AS DATE) END AS sample_date
FROM water_samples
