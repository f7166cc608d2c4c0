-- Terms by distinct mentioning (title, text), ties by term.
WITH s AS (
  SELECT DISTINCT v.term, a.title, a.text
  FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
), c AS (SELECT term, count(*)::BIGINT AS n_articles FROM s GROUP BY term)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, term))::INTEGER AS rank FROM c
