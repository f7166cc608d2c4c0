-- Mentions of each term, and lines with one, by the UTC date on which the line landed.
WITH m AS (
  SELECT (c.landed_at AT TIME ZONE 'UTC')::DATE AS day, v.term,
         len(list_filter(string_split(c.value, ' '), lambda p: p = v.term)) AS k
  FROM corpus_lines c JOIN vocabulary v ON list_contains(string_split(c.value, ' '), v.term)
)
SELECT day, term, sum(k)::BIGINT AS n_mentions, count(*)::BIGINT AS n_lines FROM m GROUP BY day, term
