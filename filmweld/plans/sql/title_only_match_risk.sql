SELECT title_clean,
    (SELECT count(*) FROM films WHERE title_clean = c.title_clean) AS catalog_rows,
    (SELECT count(*) FROM ratings WHERE title_clean = c.title_clean) AS rating_rows,
    count(*) AS pairs, count(*) FILTER (c.year = r.year) AS same_year_pairs,
    count(*) FILTER (c.year <> r.year) AS other_year_pairs,
    count(*) FILTER (c.year IS NULL OR r.year IS NULL) AS unknown_year_pairs
FROM films c JOIN ratings r USING (title_clean) GROUP BY c.title_clean
