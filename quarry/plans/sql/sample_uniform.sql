-- The 45 points with the smallest md5('42:' || id) overall, ties by id.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, max(score) AS m FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term),
points AS (SELECT q.id, v.pos::BIGINT * 50000 AS x, greatest(best.m, 0)::BIGINT AS y
           FROM q JOIN best ON best.parent_id = q.id JOIN v ON v.term = q.tag),
ranked AS (SELECT id, x, y, row_number() OVER (ORDER BY md5('42:' || id::VARCHAR), id) AS rank FROM points)
SELECT id, x, y, rank::INTEGER AS rank FROM ranked WHERE rank <= 45
