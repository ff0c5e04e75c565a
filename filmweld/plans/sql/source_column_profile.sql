WITH cells AS (
    SELECT 'film_catalog' AS table_name, column_name, value FROM film_catalog UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            title, original_title, genres, budget, revenue, release_date, original_language, runtime, overview
        )
    )
    UNION ALL
    SELECT 'film_ratings', column_name, value
    FROM film_ratings UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, date, rating, runtime, description))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS uses FROM cells)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length, first(value ORDER BY uses DESC, value) AS top_value,
    max(uses) AS top_rows
FROM counted GROUP BY table_name, column_name
