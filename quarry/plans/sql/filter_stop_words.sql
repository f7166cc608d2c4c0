-- Normalised pieces without empty words and the stop word 'the'.
WITH t AS (SELECT file_name, line_no, landed_at::TIMESTAMP AS landed_at, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS ps FROM corpus_lines),
p AS (SELECT file_name, line_no, landed_at, unnest(range(len(ps)))::INTEGER AS piece_no, unnest(ps) AS token FROM t),
w AS (SELECT file_name, line_no, landed_at, piece_no, regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word FROM p)
SELECT * FROM w WHERE word <> '' AND word <> 'the'
