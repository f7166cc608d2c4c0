-- Set index: term with each distinct mentioning (title, text).
SELECT DISTINCT v.term, a.title, a.text
FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
