SELECT coalesce(array_to_string(list_sort(genre_names), ', '), '') AS genre_set, letterboxd_rating, count(*) AS films,
    count(revenue) AS revenue_films, sum(revenue) AS revenue_sum
FROM published WHERE letterboxd_rating IS NOT NULL GROUP BY genre_set, letterboxd_rating
