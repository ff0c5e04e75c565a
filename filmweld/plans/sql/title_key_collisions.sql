SELECT coalesce(title_clean, '') AS title_clean, count(DISTINCT title) AS spellings, count(DISTINCT film_id) AS films,
    count(*) AS total_rows, first(title ORDER BY uses DESC, title) AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY title) AS uses FROM films WHERE title IS NOT NULL)
GROUP BY 1 HAVING spellings > 1
