-- One row per id; rows sharing an id are identical.
SELECT DISTINCT post_type, id, accepted_id, parent_id, score, tag FROM postings
