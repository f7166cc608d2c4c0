-- Word counts with punctuation separators and seven stop words.
WITH p AS (SELECT unnest(regexp_split_to_array(value, '[ #%?!.]')) AS token FROM corpus_lines),
w AS (SELECT regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word FROM p)
SELECT word, count(*)::BIGINT AS n FROM w
WHERE word <> '' AND word NOT IN ('the', 'a', 'an', 'of', 'and', 'to', 'in')
GROUP BY word
