-- Number of article rows mentioning 'Java'.
SELECT 'Java' AS term,
       count(*) FILTER (WHERE coalesce(list_contains(string_split(text, ' '), 'Java'), false))::BIGINT AS n_articles
FROM articles
