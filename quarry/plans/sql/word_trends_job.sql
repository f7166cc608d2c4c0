-- The ten words of each week that rose most against the latest earlier week with words.
WITH firsts AS (SELECT file_name, min(landed_at) AS landed_at FROM corpus_lines GROUP BY file_name),
w AS (SELECT date_trunc('week', landed_at AT TIME ZONE 'UTC')::DATE AS week, regexp_replace(lower(replace(regexp_replace(unnest(string_split(value, ' ')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '(\pL)σ(\PL*)$', '\1ς\2') AS word
      FROM corpus_lines JOIN firsts USING (file_name, landed_at)),
n AS (SELECT week, word, count(*) AS n FROM w WHERE word NOT IN ('', 'the') GROUP BY week, word),
weeks AS (SELECT week, sum(n) AS total, lag(week) OVER (ORDER BY week) AS before,
                 lag(sum(n)) OVER (ORDER BY week) AS total_before FROM n GROUP BY week),
c AS (SELECT n.week, n.word, n.n AS a, coalesce(b.n, 0) AS b, weeks.total AS A_, weeks.total_before AS B_
      FROM n JOIN weeks USING (week) LEFT JOIN n b ON b.week = weeks.before AND b.word = n.word
      WHERE weeks.before IS NOT NULL),
s AS (SELECT week, word, a, b, 2 * (CASE WHEN a > 0 THEN a * ln(a::DOUBLE * (A_ + B_) / ((a + b)::DOUBLE * A_)) ELSE 0 END
         + CASE WHEN b > 0 THEN b * ln(b::DOUBLE * (A_ + B_) / ((a + b)::DOUBLE * B_)) ELSE 0 END
         + CASE WHEN (A_ - a) > 0 THEN (A_ - a) * ln((A_ - a)::DOUBLE * (A_ + B_) / ((A_ - a + B_ - b)::DOUBLE * A_)) ELSE 0 END
         + CASE WHEN (B_ - b) > 0 THEN (B_ - b) * ln((B_ - b)::DOUBLE * (A_ + B_) / ((A_ - a + B_ - b)::DOUBLE * B_)) ELSE 0 END) AS score
      FROM c WHERE a * B_ > b * A_),
r AS (SELECT week, row_number() OVER (PARTITION BY week ORDER BY printf('%.10e', score)::DOUBLE DESC, word)::INTEGER AS rank,
             word, a::BIGINT AS n, b::BIGINT AS previous_n, score FROM s)
SELECT * FROM r WHERE rank <= 10
