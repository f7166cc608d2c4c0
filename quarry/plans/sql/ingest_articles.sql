-- Valid dump lines cut into title and text.
WITH p AS (SELECT line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump),
parsed AS (SELECT substring(line, 15, i - 14) AS title, substring(line, i + 15, n - 16 - (i + 14)) AS text
           FROM p WHERE i >= 14 AND i + 14 <= n - 16)
SELECT title, text FROM parsed
