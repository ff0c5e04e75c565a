WITH texts AS (
    SELECT genres, list_filter(
        range(1, length(genres) + 2),
        lambda i: regexp_matches((' ' || genres)[i], '[\pL\pN_]') <> regexp_matches(genres[i], '[\pL\pN_]')
    ) AS boundaries
    FROM (SELECT DISTINCT genres FROM published)
)
SELECT filter_id, title, genres, letterboxd_rating, budget, revenue
FROM in_range LEFT JOIN texts USING (genres)
WHERE coalesce(len(selected_genres), 0) = 0 OR len(list_filter(
    selected_genres,
    lambda term: term <> '' AND len(list_filter(
        boundaries, lambda i: starts_with(genres[i:], term) AND list_contains(boundaries, i + length(term))
    )) > 0
)) > 0
