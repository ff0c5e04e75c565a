WITH opening AS (
    SELECT * FROM published
    WHERE letterboxd_rating IS NOT NULL
        AND (len(genre_names) > 0 OR NOT EXISTS (SELECT 1 FROM published WHERE len(genre_names) > 0))
),
metrics(row_no, label, figure) AS (
    VALUES (1, 'total_films', (SELECT count(*)::DOUBLE FROM published)),
        (2, 'min_rating', (SELECT min(letterboxd_rating) FROM published)),
        (3, 'max_rating', (SELECT max(letterboxd_rating) FROM published)),
        (4, 'shown_films', (SELECT count(*)::DOUBLE FROM opening)),
        (5, 'mean_rating', (SELECT avg(letterboxd_rating) FROM opening)),
        (6, 'mean_revenue', (SELECT avg(revenue) FROM opening))
)
SELECT 'metric' AS panel, row_no::BIGINT AS row_no, label, NULL::DOUBLE AS letterboxd_rating, figure FROM metrics
UNION ALL
SELECT 'genre', row_number() OVER (ORDER BY genre), genre, NULL, NULL
FROM (SELECT DISTINCT unnest(genre_names) AS genre FROM published)
UNION ALL
SELECT 'histogram', row_number() OVER (ORDER BY letterboxd_rating), NULL, letterboxd_rating, count(*)
FROM opening GROUP BY letterboxd_rating
UNION ALL
SELECT 'preview', row_number() OVER (ORDER BY letterboxd_rating DESC, title, revenue DESC) AS place,
    title, letterboxd_rating, revenue
FROM opening QUALIFY place <= 200
UNION ALL
SELECT 'top_revenue', row_number() OVER (ORDER BY revenue DESC, letterboxd_rating DESC, title) AS place,
    title, letterboxd_rating, revenue
FROM opening WHERE revenue IS NOT NULL QUALIFY place <= 10
