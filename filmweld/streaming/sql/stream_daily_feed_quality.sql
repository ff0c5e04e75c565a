SELECT coalesce(rated_at, received_at)::DATE AS rating_day, count(*) AS entries, count(rating) AS valid_entries,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS late_entries, avg(rating) AS mean_rating
FROM entries GROUP BY rating_day
