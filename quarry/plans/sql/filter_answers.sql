-- Answer posts naming a parent, one row per id.
SELECT DISTINCT post_type, id, accepted_id, parent_id, score, tag
FROM postings WHERE post_type = 2 AND parent_id IS NOT NULL
