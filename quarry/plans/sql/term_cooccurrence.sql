-- Article rows mentioning both terms of a pair, lower position first.
SELECT v1.term AS term_a, v2.term AS term_b, count(*)::BIGINT AS n_articles
FROM articles a
JOIN vocabulary v1 ON list_contains(string_split(a.text, ' '), v1.term)
JOIN vocabulary v2 ON list_contains(string_split(a.text, ' '), v2.term) AND v1.pos < v2.pos
GROUP BY v1.term, v2.term
