-- Token occurrences and mentioning article rows per vocabulary term, zeros included.
WITH m AS (
  SELECT v.term, len(list_filter(string_split(a.text, ' '), lambda p: p = v.term)) AS k
  FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
)
SELECT v.term, coalesce(sum(m.k), 0)::BIGINT AS n_tokens, count(m.term)::BIGINT AS n_articles
FROM vocabulary v LEFT JOIN m ON m.term = v.term
GROUP BY v.term, v.pos
