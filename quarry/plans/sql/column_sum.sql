-- Sum of every stored score.
SELECT coalesce(sum(score), 0)::BIGINT AS total FROM postings
