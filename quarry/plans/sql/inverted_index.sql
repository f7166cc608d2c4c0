-- Bag index: term with every mentioning article row.
SELECT v.term, a.title, a.text
FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
