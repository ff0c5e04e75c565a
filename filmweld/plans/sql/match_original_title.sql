WITH hits AS (
    SELECT entry_id, film_id, 'title' AS matched_on FROM entries JOIN films USING (title_clean, year)
    UNION
    SELECT entry_id, film_id, 'original_title'
    FROM entries r JOIN films c ON c.original_clean = r.title_clean AND c.year = r.year
),
best AS (SELECT * FROM hits QUALIFY matched_on = max(matched_on) OVER (PARTITION BY entry_id))
SELECT entry_id, coalesce(min(matched_on), 'none') AS matched_on, min(film_id) AS film_id, count(film_id) AS candidates
FROM entries LEFT JOIN best USING (entry_id) GROUP BY entry_id
