SELECT entry_id, title_clean, year, rating,
    CASE
        WHEN title_clean IS NULL THEN 'no_key'
        WHEN year IS NULL THEN 'no_year'
        WHEN rating IS NULL THEN 'bad_rating'
        ELSE 'accepted'
    END AS status
FROM entries
