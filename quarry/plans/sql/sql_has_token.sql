-- The mention test for every article row and vocabulary term.
SELECT a.title, v.term, coalesce(list_contains(string_split(a.text, ' '), v.term), false) AS has_token
FROM articles a CROSS JOIN vocabulary v
