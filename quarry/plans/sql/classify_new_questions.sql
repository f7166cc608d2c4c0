-- Answered questions of the new posting lines, each in the nearest cluster fitted on the stored postings.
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
l AS (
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
),
new AS (
  SELECT f[1]::INTEGER AS post_type, f[2]::BIGINT AS id, nullif(f[3], '')::BIGINT AS accepted_id,
         nullif(f[4], '')::BIGINT AS parent_id, f[5]::BIGINT AS score, nullif(f[6], '') AS tag
  FROM ok
),
asked AS (SELECT DISTINCT id, tag FROM new WHERE post_type = 1),
answered AS (SELECT parent_id, max(score) AS m FROM new WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
placed AS (SELECT a.id, a.tag, v.pos::HUGEINT * 50000 AS x, greatest(answered.m, 0)::HUGEINT AS y
           FROM asked a JOIN answered ON answered.parent_id = a.id JOIN v ON v.term = a.tag)
SELECT p.id AS question_id, p.tag, p.y::BIGINT AS high_score,
       min({'d': (p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y), 'c': f.cluster_id}).c AS cluster_id
FROM placed p, final f GROUP BY p.id, p.tag, p.x, p.y
