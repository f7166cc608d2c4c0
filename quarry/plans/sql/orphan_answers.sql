-- Answers whose parent id is no question id.
WITH a AS (SELECT DISTINCT id, parent_id, score FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL)
SELECT a.id AS answer_id, a.parent_id, a.score
FROM a
WHERE NOT EXISTS (SELECT 1 FROM postings q WHERE q.post_type = 1 AND q.id = a.parent_id)
