-- The ten words that most set apart the articles mentioning each term.
WITH p AS (SELECT line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM article_dump),
parsed AS (SELECT row_number() OVER () AS id, substring(line, 15, i - 14) AS title,
                  substring(line, i + 15, n - 16 - (i + 14)) AS text
           FROM p WHERE i >= 14 AND i + 14 <= n - 16),
w AS (SELECT DISTINCT id, word FROM (SELECT id, regexp_replace(lower(replace(regexp_replace(unnest(string_split(text, ' ')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word FROM parsed)
      WHERE word NOT IN ('', 'the')),
m AS (SELECT v.term, a.id FROM parsed a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)),
size AS (SELECT term, count(*) AS inside, (SELECT count(*) FROM parsed) - count(*) AS outside FROM m GROUP BY term),
everywhere AS (SELECT word, count(*) AS n FROM w GROUP BY word),
c AS (SELECT term, word, count(*) AS a, any_value(e.n) - count(*) AS b
      FROM m JOIN w USING (id) JOIN everywhere e USING (word) GROUP BY term, word),
s AS (SELECT term, word, a, 2 * (CASE WHEN a > 0 THEN a * ln(a::DOUBLE * (size.inside + size.outside) / ((a + b)::DOUBLE * size.inside)) ELSE 0 END
         + CASE WHEN b > 0 THEN b * ln(b::DOUBLE * (size.inside + size.outside) / ((a + b)::DOUBLE * size.outside)) ELSE 0 END
         + CASE WHEN (size.inside - a) > 0 THEN (size.inside - a) * ln((size.inside - a)::DOUBLE * (size.inside + size.outside) / ((size.inside - a + size.outside - b)::DOUBLE * size.inside)) ELSE 0 END
         + CASE WHEN (size.outside - b) > 0 THEN (size.outside - b) * ln((size.outside - b)::DOUBLE * (size.inside + size.outside) / ((size.inside - a + size.outside - b)::DOUBLE * size.outside)) ELSE 0 END) AS score
      FROM c JOIN size USING (term) WHERE a * size.outside > b * size.inside AND word <> lower(term)),
r AS (SELECT term, row_number() OVER (PARTITION BY term ORDER BY printf('%.10e', score)::DOUBLE DESC, word)::INTEGER AS rank,
             word, a::BIGINT AS n_articles, score FROM s)
SELECT * FROM r WHERE rank <= 10
