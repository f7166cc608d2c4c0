-- Posting ids stored more than once, with the number of copies.
SELECT id, post_type, count(*)::BIGINT AS copies
FROM postings
GROUP BY id, post_type
HAVING count(*) > 1
