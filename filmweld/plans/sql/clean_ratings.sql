SELECT entry_id, title_clean, year, rating,
    CASE
        WHEN coalesce(trim(raw_rating, ' '), '') = '' THEN 'missing'
        WHEN number IS NULL THEN 'malformed'
        WHEN number > 5 THEN 'out_of_range'
        ELSE 'ok'
    END AS rating_status
FROM entries
