WITH floors AS (SELECT [0, 1000, 10000, 100000, 1000000, 10000000]::BIGINT[] AS steps),
grid AS (
    SELECT budget_floor, unnest(steps) AS revenue_floor FROM (SELECT unnest(steps) AS budget_floor, steps FROM floors)
),
marked AS (
    SELECT * FROM films
    LEFT JOIN (SELECT DISTINCT title_clean, year, true AS is_rated FROM rated) USING (title_clean, year)
)
SELECT budget_floor, revenue_floor, count(film_id) AS catalog_rows,
    count(DISTINCT title) FILTER (is_rated) AS final_rows
FROM grid LEFT JOIN marked ON budget >= budget_floor AND revenue >= revenue_floor
GROUP BY budget_floor, revenue_floor
