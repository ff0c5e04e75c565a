SELECT entry_id, film_id, title_clean, r.year AS rating_year, c.year AS catalog_year
FROM entries r JOIN films c USING (title_clean)
WHERE abs(r.year - c.year) <= 2
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY abs(r.year - c.year), c.year, film_id) = 1
