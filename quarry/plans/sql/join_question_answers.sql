-- Every question paired with each of its answers.
WITH q AS (SELECT DISTINCT id, tag, score FROM postings WHERE post_type = 1),
a AS (SELECT DISTINCT id, parent_id, score FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL)
SELECT q.id AS question_id, a.id AS answer_id, q.tag, q.score AS question_score, a.score AS answer_score
FROM q JOIN a ON a.parent_id = q.id
