-- Each mentioned term with the sorted titles of its mentioning article rows.
SELECT v.term, list(a.title ORDER BY a.title) AS titles
FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
GROUP BY v.term
