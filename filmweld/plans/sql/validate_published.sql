WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (coalesce(trim(title, ' '), '') = '') AS missing_title,
        count(*) FILTER (title_rows > 1) AS repeated_title,
        count(*) FILTER (contains(title, '"') OR contains(title, '\\')) AS unclean_title,
        count(*) FILTER (letterboxd_rating IS NULL) AS missing_rating,
        count(*) FILTER (letterboxd_rating NOT BETWEEN 0 AND 5) AS rating_out_of_range,
        count(*) FILTER (coalesce(budget, 0) < 1000) AS bad_budget,
        count(*) FILTER (coalesce(revenue, 0) < 1000) AS bad_revenue,
        count(*) FILTER (len(genre_names) = 0) AS no_genres
    FROM (SELECT *, count(title) OVER (PARTITION BY title) AS title_rows FROM published)
)
SELECT rule_name, if(rule_name IN ('repeated_title', 'no_genres'), 'warning', 'error') AS severity, failed_rows,
    total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE failed_rows)
