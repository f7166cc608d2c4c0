-- The same points with y = the question's own score.
WITH q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
best AS (SELECT DISTINCT parent_id FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term)
SELECT q.id, v.pos::BIGINT * 50000 AS x, q.score::BIGINT AS y
FROM q JOIN best ON best.parent_id = q.id JOIN v ON v.term = q.tag
