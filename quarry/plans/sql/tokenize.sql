-- Pieces of every corpus line cut at spaces, with 0-based positions.
WITH t AS (SELECT file_name, line_no, landed_at::TIMESTAMP AS landed_at, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS ps FROM corpus_lines)
SELECT file_name, line_no, landed_at, unnest(range(len(ps)))::INTEGER AS piece_no, unnest(ps) AS token FROM t
