-- Questions without any answer.
WITH q AS (SELECT DISTINCT id, tag, score, accepted_id FROM postings WHERE post_type = 1)
SELECT q.id AS question_id, q.tag, q.score, q.accepted_id
FROM q
WHERE NOT EXISTS (SELECT 1 FROM postings a
                  WHERE a.post_type = 2 AND a.parent_id = q.id)
