-- Every term ranked by mentioning articles of the parsed dump, zeros included.
WITH p AS (SELECT line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump),
parsed AS (SELECT substring(line, 15, i - 14) AS title, substring(line, i + 15, n - 16 - (i + 14)) AS text
           FROM p WHERE i >= 14 AND i + 14 <= n - 16),
c AS (
  SELECT v.term, v.pos, count(a.title)::BIGINT AS n_articles
  FROM vocabulary v LEFT JOIN parsed a ON list_contains(string_split(a.text, ' '), v.term)
  GROUP BY v.term, v.pos
)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, pos DESC))::INTEGER AS rank FROM c
