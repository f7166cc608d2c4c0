-- Answered, vocabulary-tagged questions as (pos * 50000, floored best answer score).
WITH q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, max(score) AS m FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term)
SELECT q.id, v.pos::BIGINT * 50000 AS x, greatest(best.m, 0)::BIGINT AS y
FROM q JOIN best ON best.parent_id = q.id JOIN v ON v.term = q.tag
