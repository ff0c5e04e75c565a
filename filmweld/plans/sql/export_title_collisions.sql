SELECT replace(replace(title, '\\', ''), '"', '''') AS export_title, list_sort(list(DISTINCT title)) AS raw_titles,
    count(DISTINCT film_id) AS films
FROM film_catalog WHERE title IS NOT NULL GROUP BY export_title HAVING count(DISTINCT title) > 1
