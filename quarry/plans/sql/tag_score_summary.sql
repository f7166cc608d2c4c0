-- Per vocabulary language: questions, answered questions, exact median floored best score.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1),
best AS (SELECT parent_id, greatest(max(score), 0) AS h FROM postings
         WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT v.term, count(q.id)::BIGINT AS n_questions, count(best.h)::BIGINT AS n_answered,
       trunc(median(best.h))::BIGINT AS median_high_score
FROM vocabulary v
LEFT JOIN q ON q.tag = v.term
LEFT JOIN best ON best.parent_id = q.id
GROUP BY v.term, v.pos
