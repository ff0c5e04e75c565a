SELECT title_clean, year, entry_id, rating, coalesce(rated_at, received_at) AS rating_time
FROM rated QUALIFY row_number() OVER (PARTITION BY title_clean, year ORDER BY rating_time DESC, entry_id DESC) = 1
