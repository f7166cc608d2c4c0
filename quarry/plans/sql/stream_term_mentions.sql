-- Final per-term counts of valid dump articles mentioning each term.
WITH p AS (SELECT line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump),
parsed AS (SELECT substring(line, 15, i - 14) AS title, substring(line, i + 15, n - 16 - (i + 14)) AS text
           FROM p WHERE i >= 14 AND i + 14 <= n - 16)
SELECT v.term, count(*)::BIGINT AS n_articles
FROM vocabulary v JOIN parsed a ON list_contains(string_split(a.text, ' '), v.term)
GROUP BY v.term
