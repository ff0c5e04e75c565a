WITH placed AS (
    SELECT budget, revenue, floor(letterboxd_rating)::INTEGER AS stars,
        (1 + 10 * (rank() OVER (ORDER BY budget) - 1) // count(*) OVER ())::INTEGER AS budget_decile
    FROM published WHERE letterboxd_rating BETWEEN 0 AND 5 AND budget >= 1000 AND revenue >= 1000
)
SELECT budget_decile, stars, count(*) AS films, count(*) FILTER (revenue >= budget) AS paid_back,
    sum(revenue) / sum(budget) AS pooled_return, median(revenue / budget) AS median_return,
    sum(revenue) FILTER (is_hit) / sum(revenue) AS hit_share
FROM (
    SELECT *, row_number() OVER (cell ORDER BY revenue DESC) <= ceil(count(*) OVER cell / 10) AS is_hit
    FROM placed WINDOW cell AS (PARTITION BY budget_decile, stars)
)
GROUP BY budget_decile, stars
