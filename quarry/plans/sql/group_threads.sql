-- Each answered question with its answers nested, sorted by id.
WITH q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
a AS (SELECT DISTINCT id, parent_id, score FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL)
SELECT q.id AS question_id, q.tag, q.score,
       list({'id': a.id, 'score': a.score} ORDER BY a.id) AS answers
FROM q JOIN a ON a.parent_id = q.id
GROUP BY q.id, q.tag, q.score
