WITH listed AS (
    SELECT *, list_distinct(list_transform(
        string_split(coalesce(genres, ''), ','),
        lambda piece: nullif(regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
    )) AS genre_names
    FROM exported
),
viewed AS (SELECT *, len(genre_names) > 0 OR max(len(genre_names)) OVER () = 0 AS is_shown FROM listed)
SELECT count(*) AS total_films, min(letterboxd_rating) AS min_rating, max(letterboxd_rating) AS max_rating,
    (SELECT count(DISTINCT genre) FROM (SELECT unnest(genre_names) AS genre FROM listed)) AS genre_count,
    count(*) FILTER (is_shown) AS shown_films, avg(letterboxd_rating) FILTER (is_shown) AS mean_rating,
    avg(revenue) FILTER (is_shown) AS mean_revenue, (max(revenue) FILTER (is_shown))::DOUBLE AS top_revenue
FROM viewed
