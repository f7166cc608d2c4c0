-- People parsed from the non-empty lines as headerless CSV (name, age).
WITH l AS (SELECT line FROM people_lines WHERE line <> ''),
s AS (
  SELECT CASE WHEN regexp_matches(line, '^"[^"]*"(,|$)') THEN regexp_extract(line, '^"([^"]*)"', 1)
              ELSE split_part(line, ',', 1) END AS f1,
         CASE WHEN regexp_matches(line, '^"[^"]*"(,|$)') THEN regexp_extract(line, '^"[^"]*",?([^,]*)', 1)
              ELSE split_part(line, ',', 2) END AS f2
  FROM l
), people AS (
  SELECT nullif(f1, '') AS name,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN try_cast(f2 AS INTEGER) END AS age
  FROM s
)
SELECT name, age FROM people
