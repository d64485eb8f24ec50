-- uses: commune_matches
WITH folded AS (
    SELECT DISTINCT name,
        nullif(trim(regexp_replace(strip_accents(lower(name)), '[^a-z0-9]+', ' ', 'g')), '')
            AS plain
    FROM (SELECT commune AS name FROM commune_matches UNION SELECT city FROM cities)
)
SELECT commune, c.city, levenshtein(a.plain, b.plain)::INT AS distance, samples
FROM commune_matches m
JOIN folded a ON a.name = commune
JOIN (cities c JOIN folded b ON b.name = c.city) ON levenshtein(a.plain, b.plain) <= 1
WHERE m.city IS NULL
QUALIFY row_number() OVER (PARTITION BY commune ORDER BY distance, ord) = 1
