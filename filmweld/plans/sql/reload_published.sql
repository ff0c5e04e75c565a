SELECT * EXCLUDE (genre_names) FROM published
