-- Why posting lines were set aside: the first rule each invalid line breaks.
WITH l AS (
  SELECT line, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM posting_lines
), f AS (SELECT line, l, string_split(l, ',') AS f FROM l),
r AS (
  SELECT CASE
    WHEN line IS NULL THEN 'null line'
    WHEN l = '' THEN 'empty line'
    WHEN len(f) < 5 THEN 'fewer than 5 fields'
    WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL) THEN 'bad post_type'
    WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL) THEN 'bad id'
    WHEN NOT (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)) THEN 'bad accepted_id'
    WHEN NOT (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)) THEN 'bad parent_id'
    WHEN NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL) THEN 'bad score'
  END AS reason
  FROM f
)
SELECT reason, count(*)::BIGINT AS n_lines FROM r WHERE reason IS NOT NULL GROUP BY reason
