SELECT filter_id, (SELECT count(*) FROM published) AS total_films, count(letterboxd_rating) AS shown_films,
    avg(letterboxd_rating) AS mean_rating, avg(revenue) AS mean_revenue,
    coalesce(printf('%.2f', mean_rating), 'N/A') AS rating_text,
    coalesce(format('{:,}', trunc(mean_revenue)::HUGEINT), 'N/A') AS revenue_text
FROM report_filters LEFT JOIN shown USING (filter_id) GROUP BY filter_id
