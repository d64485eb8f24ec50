WITH split AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[a-z0-9\x{80}-\x{10FFFF}]+') AS words
  FROM documents
), ngrams AS (
  SELECT doc_id, least(word_no - 1, 2) AS context,
         lag(word, 2) OVER own AS a, lag(word) OVER own AS b, word AS c
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split)
  WINDOW own AS (PARTITION BY doc_id ORDER BY word_no)
), unigrams AS (SELECT c, count(*) - 1 AS n FROM ngrams GROUP BY ALL
), bigrams AS (SELECT b, c, count(*) - 1 AS n FROM ngrams GROUP BY ALL
), trigrams AS (SELECT a, b, c, count(*) - 1 AS n FROM ngrams GROUP BY ALL
), scored AS (
  SELECT doc_id, context - CASE WHEN abc.n > 0 THEN 2 WHEN bc.n > 0 THEN 1 ELSE 0 END AS backoffs,
         CASE WHEN abc.n > 0 THEN abc.n / ab.n WHEN bc.n > 0 THEN bc.n / only_b.n
              ELSE greatest(only_c.n::DOUBLE, 0.4) / (SELECT greatest(count(*) - 1, 1) FROM ngrams)
         END AS frequency
  FROM ngrams AS g
  JOIN unigrams AS only_c ON only_c.c = g.c
  LEFT JOIN unigrams AS only_b ON only_b.c = g.b
  LEFT JOIN bigrams AS bc ON bc.b = g.b AND bc.c = g.c
  LEFT JOIN bigrams AS ab ON ab.b = g.a AND ab.c = g.b
  LEFT JOIN trigrams AS abc ON abc.a = g.a AND abc.b = g.b AND abc.c = g.c
)
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
