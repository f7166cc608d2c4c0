-- One row per article row and vocabulary term it mentions.
SELECT v.term, v.pos, a.title
FROM articles a JOIN vocabulary v ON list_contains(string_split(a.text, ' '), v.term)
