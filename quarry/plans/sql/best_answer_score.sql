-- Best answer score, floored at 0, of each answered question.
WITH q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, max(score) AS m FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.id AS question_id, q.tag, q.score, greatest(best.m, 0)::BIGINT AS high_score
FROM q JOIN best ON best.parent_id = q.id
