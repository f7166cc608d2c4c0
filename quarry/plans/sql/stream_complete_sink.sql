-- Final complete snapshot of the running token counts.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS value FROM corpus_lines)
SELECT value, count(*)::BIGINT AS count FROM t GROUP BY value
