SELECT 'title_year' AS match_on,
    (SELECT count(*) FROM films WHERE title_clean IS NOT NULL AND year IS NOT NULL) AS catalog_rows,
    (SELECT count(*) FROM ratings WHERE title_clean IS NOT NULL AND year IS NOT NULL) AS rating_rows,
    (SELECT count(*) FROM films JOIN ratings USING (title_clean, year)) AS approx_pairs
UNION ALL
SELECT 'title', (SELECT count(title_clean) FROM films), (SELECT count(title_clean) FROM ratings),
    (SELECT count(*) FROM films JOIN ratings USING (title_clean))
