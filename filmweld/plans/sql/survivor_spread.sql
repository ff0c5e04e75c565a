SELECT title, count(*) AS matches, min(rating) AS min_rating, max(rating) AS max_rating,
    min(budget) AS min_budget, max(budget) AS max_budget, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM funded JOIN ratings USING (title_clean, year)
WHERE rating IS NOT NULL GROUP BY title HAVING count(DISTINCT (rating, budget, revenue)) > 1
