-- Most frequent language of each cluster, ties to the lower position.
WITH RECURSIVE q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, max(score) AS m FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term),
points AS (SELECT q.id, v.pos::BIGINT * 50000 AS x, greatest(best.m, 0)::BIGINT AS y
           FROM q JOIN best ON best.parent_id = q.id JOIN v ON v.term = q.tag),
ranked AS (SELECT id, x, y, row_number() OVER (PARTITION BY x ORDER BY md5('42:' || id::VARCHAR), id) AS rank
           FROM points),
seeds AS (SELECT (row_number() OVER (ORDER BY x, rank) - 1)::INTEGER AS cluster_id, x, y
          FROM ranked WHERE rank <= 3),
wp AS (SELECT x, y, count(*)::BIGINT AS w FROM points GROUP BY x, y),
km(pass, cluster_id, x, y, total) AS (
  SELECT 0, cluster_id, x, y, NULL::DOUBLE FROM seeds
  UNION ALL
  SELECT pass, cluster_id, nx, ny, sum(((x - nx) * (x - nx) + (y - ny) * (y - ny))::DOUBLE) OVER () AS total
  FROM (
    SELECT c.pass + 1 AS pass, c.cluster_id, c.x, c.y, coalesce(s.sx // s.n, c.x) AS nx, coalesce(s.sy // s.n, c.y) AS ny
    FROM (SELECT * FROM km WHERE pass < 120 AND (total IS NULL OR total >= 20)) c
    LEFT JOIN (
      SELECT a.cid, sum(a.w) AS n, sum(a.x * a.w) AS sx, sum(a.y * a.w) AS sy
      FROM (
        SELECT wp.x, wp.y, wp.w,
               min({'d': (wp.x - k.x) * (wp.x - k.x) + (wp.y - k.y) * (wp.y - k.y), 'c': k.cluster_id}).c AS cid
        FROM wp, (SELECT * FROM km WHERE pass < 120 AND (total IS NULL OR total >= 20)) k
        GROUP BY wp.x, wp.y, wp.w
      ) a GROUP BY a.cid
    ) s ON s.cid = c.cluster_id
  )
),
final AS (SELECT cluster_id, x, y FROM km WHERE pass = (SELECT max(pass) FROM km)),
assigned AS (
  SELECT p.id, p.x, p.y,
         min({'d': (p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y), 'c': f.cluster_id}).c AS cluster_id
  FROM points p, final f GROUP BY p.id, p.x, p.y
),
per_x AS (SELECT cluster_id, x, count(*) AS nx FROM assigned GROUP BY cluster_id, x),
dominant AS (SELECT cluster_id, min({'n': -nx, 'x': x}).x AS x, max(nx) AS nx, sum(nx) AS size
             FROM per_x GROUP BY cluster_id),
medians AS (SELECT cluster_id, trunc(median(y))::BIGINT AS median FROM assigned GROUP BY cluster_id),
summary AS (
  SELECT d.cluster_id, vt.term AS label, 100.0 * d.nx / d.size AS percent,
         (100 * (d.nx // d.size))::DOUBLE AS integer_percent, d.size::BIGINT AS size, m.median
  FROM dominant d JOIN medians m USING (cluster_id)
  LEFT JOIN vocabulary vt ON vt.pos = d.x // 50000
)
SELECT cluster_id, label FROM summary
