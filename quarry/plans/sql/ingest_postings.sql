-- Typed postings from valid comma-separated lines.
WITH l AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM posting_lines
), f AS (SELECT string_split(l, ',') AS f FROM l),
ok AS (
  SELECT f FROM f
  WHERE len(f) >= 5
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
    AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL))
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL
)
SELECT f[1]::INTEGER AS post_type, f[2]::BIGINT AS id, nullif(f[3], '')::BIGINT AS accepted_id,
       nullif(f[4], '')::BIGINT AS parent_id, f[5]::BIGINT AS score, nullif(f[6], '') AS tag
FROM ok
