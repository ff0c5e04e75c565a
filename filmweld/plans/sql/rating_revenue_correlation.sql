WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY genre ORDER BY rating) + (count(*) OVER (PARTITION BY genre, rating) - 1) / 2
            AS rating_rank,
        rank() OVER (PARTITION BY genre ORDER BY revenue) + (count(*) OVER (PARTITION BY genre, revenue) - 1) / 2
            AS revenue_rank
    FROM (
        SELECT unnest(genre_names) AS genre, letterboxd_rating AS rating, budget, revenue
        FROM published WHERE letterboxd_rating BETWEEN 0 AND 5 AND budget >= 1000 AND revenue >= 1000
    )
)
SELECT genre, count(*) AS films,
    CASE WHEN count(*) >= 3 AND count(DISTINCT rating) > 1 AND count(DISTINCT revenue) > 1
        THEN corr(rating, ln(revenue)) END AS rating_pearson,
    CASE WHEN count(*) >= 3 AND count(DISTINCT budget) > 1 AND count(DISTINCT revenue) > 1
        THEN corr(ln(budget), ln(revenue)) END AS budget_pearson,
    CASE WHEN rating_pearson IS NOT NULL THEN corr(rating_rank, revenue_rank) END AS rating_spearman
FROM ranked GROUP BY genre
