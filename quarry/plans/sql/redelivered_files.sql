-- File names delivered more than once, with their first and last landing times.
SELECT file_name, count(DISTINCT landed_at)::BIGINT AS deliveries,
       min(landed_at)::TIMESTAMP AS first_landed_at, max(landed_at)::TIMESTAMP AS last_landed_at
FROM corpus_lines
GROUP BY file_name
HAVING count(DISTINCT landed_at) > 1
