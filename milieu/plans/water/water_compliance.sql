-- uses: commune_matches, dated_samples
SELECT ['city_year', 'city', NULL, 'all'][grouping(city, sample_year) + 1] AS grain,
    city, sample_year, count(*) AS samples,
    count(*) FILTER (plvconformitebacterio = 'N') AS bact_failed,
    count(*) FILTER (plvconformitechimique = 'N') AS chem_failed,
    count(*) FILTER (plvconformitereferencebact = 'N' OR plvconformitereferencechim = 'N')
        AS advisory_failed,
    avg(CASE plvconformitebacterio WHEN 'C' THEN 1 WHEN 'N' THEN 0 END) AS bact_rate,
    avg(CASE plvconformitechimique WHEN 'C' THEN 1 WHEN 'N' THEN 0 END) AS chem_rate
FROM (SELECT *, year(sample_date)::INT AS sample_year FROM dated_samples)
JOIN commune_matches ON commune = nomcommuneprinc
WHERE city IS NOT NULL AND sample_year IS NOT NULL
GROUP BY ROLLUP (city, sample_year)
HAVING count(*) > 0
