SELECT year, count(*) FILTER (listed AND in_feed) AS in_both, count(*) FILTER (in_feed IS NULL) AS catalog_only,
    count(*) FILTER (listed IS NULL) AS ratings_only, in_both / nullif(in_both + catalog_only, 0) AS catalog_coverage
FROM (SELECT DISTINCT title_clean, year, true AS listed FROM films)
FULL JOIN (SELECT DISTINCT title_clean, year, true AS in_feed FROM ratings) USING (title_clean, year)
WHERE title_clean IS NOT NULL AND year IS NOT NULL GROUP BY year
