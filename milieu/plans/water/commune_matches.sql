WITH spellings AS (
    SELECT nomcommuneprinc AS commune, city AS replacement, count(*) AS samples,
        lower(nullif(coalesce(city, nomcommuneprinc), '')) AS name
    FROM water_samples LEFT JOIN city_aliases ON alias_name = nomcommuneprinc
    GROUP BY ALL
), matched AS (
    SELECT *, (SELECT arg_min(city, ord) FROM cities WHERE contains(lower(city), name)) AS city
    FROM spellings
)
SELECT commune, city,
    CASE WHEN city IS NULL THEN 'none' WHEN replacement IS NOT NULL THEN 'alias'
         WHEN name = lower(city) THEN 'exact' ELSE 'substring' END AS match_kind,
    samples
FROM matched
