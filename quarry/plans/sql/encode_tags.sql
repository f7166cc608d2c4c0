-- Questions whose tag equals a vocabulary term, with the term's lowest position.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1),
v AS (SELECT term, min(pos) AS pos FROM vocabulary GROUP BY term)
SELECT q.id AS question_id, q.tag, v.pos FROM q JOIN v ON v.term = q.tag
