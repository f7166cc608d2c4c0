-- The ten pairs of neighbouring words that stand together far more often than chance.
WITH firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM corpus_lines GROUP BY file_name),
w AS (SELECT file_name, line_no, generate_subscripts(pieces, 1) AS k, regexp_replace(lower(replace(regexp_replace(unnest(pieces), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word
      FROM (SELECT file_name, line_no, string_split(value, ' ') AS pieces
            FROM corpus_lines JOIN firsts USING (file_name, landed_at))),
p AS (SELECT word AS u, lead(word) OVER (PARTITION BY file_name ORDER BY line_no, k) AS v FROM w WHERE word <> ''),
n AS (SELECT u, v, count(*) AS n FROM p WHERE v IS NOT NULL AND u <> 'the' AND v <> 'the' GROUP BY u, v),
c AS (SELECT u, v, n, sum(n) OVER (PARTITION BY u) AS r, sum(n) OVER (PARTITION BY v) AS c, sum(n) OVER () AS total FROM n),
s AS (SELECT u, v, n, 2 * (CASE WHEN n > 0 THEN n * ln(n::DOUBLE * (r + (total - r)) / ((n + (c - n))::DOUBLE * r)) ELSE 0 END
         + CASE WHEN (c - n) > 0 THEN (c - n) * ln((c - n)::DOUBLE * (r + (total - r)) / ((n + (c - n))::DOUBLE * (total - r))) ELSE 0 END
         + CASE WHEN (r - n) > 0 THEN (r - n) * ln((r - n)::DOUBLE * (r + (total - r)) / ((r - n + (total - r) - (c - n))::DOUBLE * r)) ELSE 0 END
         + CASE WHEN ((total - r) - (c - n)) > 0 THEN ((total - r) - (c - n)) * ln(((total - r) - (c - n))::DOUBLE * (r + (total - r)) / ((r - n + (total - r) - (c - n))::DOUBLE * (total - r))) ELSE 0 END) AS score
      FROM c WHERE n * total > r * c)
SELECT u AS first_word, v AS second_word,
       row_number() OVER (ORDER BY printf('%.10e', score)::DOUBLE DESC, u, v)::INTEGER AS rank, n::BIGINT AS n, score
FROM s ORDER BY rank LIMIT 10
