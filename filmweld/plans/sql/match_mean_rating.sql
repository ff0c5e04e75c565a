SELECT film_id, title_clean, year, count(*) AS entries, avg(rating) AS mean_rating, median(rating) AS median_rating,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM (SELECT DISTINCT film_id, title_clean, year FROM films) JOIN rated USING (title_clean, year)
GROUP BY film_id, title_clean, year
