SELECT change_id, entry_id, film_id, rating
FROM film_rows c JOIN rated r USING (title_clean, year)
WHERE taken_from = 'upserts' AND budget >= 1000 AND revenue >= 1000
    AND r.received_at >= c.received_at AND r.received_at < c.received_at + INTERVAL 7 DAYS
