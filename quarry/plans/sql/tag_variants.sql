-- Per vocabulary term: exactly tagged questions and tags equal to it only after trimming and lower-casing.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1 AND tag IS NOT NULL),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term),
folded AS (SELECT lower(trim(term)) AS key, min(pos) AS pos FROM vocabulary GROUP BY lower(trim(term))),
m AS (
  SELECT f.pos, count(*) FILTER (WHERE e.pos = f.pos) AS n_exact, count(*) FILTER (WHERE e.pos IS NULL) AS n_variant
  FROM q JOIN folded f ON f.key = lower(trim(q.tag)) LEFT JOIN v e ON e.term = q.tag
  GROUP BY f.pos
)
SELECT vv.term, coalesce(m.n_exact, 0)::BIGINT AS n_exact, coalesce(m.n_variant, 0)::BIGINT AS n_variant
FROM vocabulary vv LEFT JOIN m ON m.pos = vv.pos
