-- How often the first answer to a question is a best one, and how often chance would make it so.
WITH q AS (SELECT DISTINCT id, tag FROM postings WHERE post_type = 1),
a AS (SELECT DISTINCT id, parent_id, score FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL),
s AS (SELECT parent_id, count(*) AS n, arg_min(score, id) AS first, max(score) AS best, list(score) AS scores
      FROM a GROUP BY parent_id HAVING count(*) >= 2),
t AS (SELECT q.tag, first = best AS first_best, len(list_filter(scores, lambda x: x = best)) / n AS chance
      FROM q JOIN s ON s.parent_id = q.id)
SELECT v.term, count(t.tag)::BIGINT AS n_questions, count(*) FILTER (first_best)::BIGINT AS n_first_best,
       coalesce(sum(chance), 0)::DOUBLE AS expected_first_best
FROM vocabulary v LEFT JOIN t ON t.tag = v.term GROUP BY v.term
