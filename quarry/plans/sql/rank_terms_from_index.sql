-- Ranking read off the bag index: entries per term, ties by term.
WITH c AS (
  SELECT v.term, count(*)::BIGINT AS n_articles
  FROM vocabulary v JOIN articles a ON list_contains(string_split(a.text, ' '), v.term)
  GROUP BY v.term
)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, term))::INTEGER AS rank FROM c
