SELECT (SELECT count(*) FROM films) AS catalog_rows, (SELECT count(*) FROM ratings) AS rating_rows,
    (SELECT count(*) FROM funded) AS floor_rows, count(*) AS joined_rows, count(rating) AS rated_rows,
    count(DISTINCT title) FILTER (rating IS NOT NULL) AS final_rows
FROM funded JOIN ratings USING (title_clean, year)
