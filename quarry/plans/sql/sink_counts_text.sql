-- Word counts as the written text lines '(word,n)'.
WITH p AS (SELECT unnest(string_split(value, ' ')) AS token FROM corpus_lines),
w AS (SELECT regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word FROM p),
counts AS (SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' AND word <> 'the' GROUP BY word)
SELECT '(' || word || ',' || n::VARCHAR || ')' AS line FROM counts
