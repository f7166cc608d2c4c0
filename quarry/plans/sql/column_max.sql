-- Largest stored score.
SELECT max(score)::BIGINT AS max_value FROM postings
