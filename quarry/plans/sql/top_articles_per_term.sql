-- The ten distinct articles that mention each term most often.
WITH a AS (SELECT DISTINCT title, text FROM articles),
m AS (SELECT v.term, a.title, a.text, len(list_filter(string_split(a.text, ' '), lambda p: p = v.term))::BIGINT AS n_mentions
      FROM a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)),
r AS (SELECT term, row_number() OVER (PARTITION BY term ORDER BY n_mentions DESC, title, text)::INTEGER AS rank, title, n_mentions
      FROM m)
SELECT * FROM r WHERE rank <= 10
