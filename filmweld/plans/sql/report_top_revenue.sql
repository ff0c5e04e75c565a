SELECT filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY revenue DESC, sort_key, title, letterboxd_rating))::INTEGER
        AS row_no,
    title, revenue, letterboxd_rating
FROM shown WHERE revenue IS NOT NULL QUALIFY row_no <= 10
