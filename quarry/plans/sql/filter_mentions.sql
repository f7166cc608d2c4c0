-- Articles whose text has 'Java' as a piece between single spaces.
SELECT title, text FROM articles WHERE coalesce(list_contains(string_split(text, ' '), 'Java'), false)
