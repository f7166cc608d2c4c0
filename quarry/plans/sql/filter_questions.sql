-- Question posts, one row per id.
SELECT DISTINCT post_type, id, accepted_id, parent_id, score, tag
FROM postings WHERE post_type = 1
