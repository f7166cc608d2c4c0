-- Word counts over the first delivery of each file name only.
WITH firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM corpus_lines GROUP BY file_name),
lines AS (SELECT c.value FROM corpus_lines c JOIN firsts f USING (file_name, landed_at)),
p AS (SELECT unnest(string_split(value, ' ')) AS token FROM lines),
w AS (SELECT regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word FROM p)
SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' AND word <> 'the' GROUP BY word
