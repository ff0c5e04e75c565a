SELECT film_id, nullif(replace(replace(title, '\\', ''), '"', ''''), '') AS title,
    nullif(original_title, '') AS original_title, nullif(genres, '') AS genres, nullif(overview, '') AS overview
FROM films
