-- Answer count, best raw score and accepted answer's score per answered question.
WITH q AS (SELECT DISTINCT id, accepted_id FROM postings WHERE post_type = 1),
a AS (SELECT DISTINCT id, parent_id, score FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL),
s AS (
  SELECT q.id AS question_id, count(*) AS n_answers, max(a.score) AS max_answer_score,
         max(a.score) FILTER (WHERE a.id = q.accepted_id) AS accepted_score
  FROM q JOIN a ON a.parent_id = q.id
  GROUP BY q.id
)
SELECT question_id, n_answers::BIGINT AS n_answers, max_answer_score, accepted_score,
       CASE WHEN accepted_score IS NULL THEN NULL ELSE accepted_score = max_answer_score END AS accepted_is_best
FROM s
