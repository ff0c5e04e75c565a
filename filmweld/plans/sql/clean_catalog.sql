SELECT film_id, title, title_clean, year, genres, budget, revenue,
    coalesce(budget >= 1000 AND revenue >= 1000, false) AS passes_floor
FROM films
