-- Article count and rank of every term before and after the stored articles are updated from the dump.
WITH p AS (SELECT line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump),
parsed AS (SELECT row_number() OVER () AS id, substring(line, 15, i - 14) AS title,
                  substring(line, i + 15, n - 16 - (i + 14)) AS text
           FROM p WHERE i >= 14 AND i + 14 <= n - 16),
updated AS (
  SELECT title, text FROM parsed
  UNION ALL
  SELECT title, text FROM articles a
  WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.title = a.title AND (a.title <> '' OR p.text = a.text))
),
b AS (SELECT v.term, v.pos, count(a.title)::BIGINT AS n FROM vocabulary v
      LEFT JOIN articles a ON list_contains(string_split(a.text, ' '), v.term) GROUP BY v.term, v.pos),
u AS (SELECT v.term, v.pos, count(a.title)::BIGINT AS n FROM vocabulary v
      LEFT JOIN updated a ON list_contains(string_split(a.text, ' '), v.term) GROUP BY v.term, v.pos)
SELECT term, b.n AS n_before, u.n AS n_after, (row_number() OVER (ORDER BY b.n DESC, b.pos DESC))::INTEGER AS rank_before,
       (row_number() OVER (ORDER BY u.n DESC, u.pos DESC))::INTEGER AS rank_after
FROM b JOIN u USING (term)
