-- Every term by mentioning article rows, zeros included, ties by larger position.
WITH c AS (
  SELECT v.term, v.pos, count(a.title)::BIGINT AS n_articles
  FROM vocabulary v LEFT JOIN articles a ON list_contains(string_split(a.text, ' '), v.term)
  GROUP BY v.term, v.pos
)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, pos DESC))::INTEGER AS rank FROM c
