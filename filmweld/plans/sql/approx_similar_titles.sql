WITH cut AS (
    SELECT *, list_distinct(list_transform(range(1, length(title_clean) - 1), lambda i: title_clean[i:i + 2])) AS grams
    FROM (SELECT title_clean, year, true AS listed FROM films UNION SELECT title_clean, year, false FROM ratings)
    WHERE length(title_clean) >= 3
)
SELECT c.title_clean AS catalog_key, r.title_clean AS rating_key, year,
    len(list_intersect(c.grams, r.grams)) / len(list_distinct(c.grams || r.grams)) AS similarity
FROM cut c JOIN cut r USING (year)
WHERE c.listed AND NOT r.listed AND catalog_key <> rating_key AND similarity >= 0.7
