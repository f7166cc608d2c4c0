-- Nearest seed centre of each point, ties to the lowest cluster id.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, max(score) AS m FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term),
points AS (SELECT q.id, v.pos::BIGINT * 50000 AS x, greatest(best.m, 0)::BIGINT AS y
           FROM q JOIN best ON best.parent_id = q.id JOIN v ON v.term = q.tag),
ranked AS (SELECT id, x, y, row_number() OVER (PARTITION BY x ORDER BY md5('42:' || id::VARCHAR), id) AS rank
           FROM points),
seeds AS (SELECT (row_number() OVER (ORDER BY x, rank) - 1)::INTEGER AS cluster_id, id, x, y
          FROM ranked WHERE rank <= 3),
nearest AS (SELECT p.id, p.x, p.y, s.cluster_id,
                   ((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist
            FROM points p, seeds s
            QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, s.cluster_id) = 1)
SELECT id, cluster_id FROM nearest
