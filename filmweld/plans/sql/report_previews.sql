SELECT filter_id,
    (row_number() OVER (
        PARTITION BY filter_id ORDER BY sort_key, title, genres, letterboxd_rating, budget, revenue
    ))::INTEGER AS row_no,
    title, genres, letterboxd_rating, budget, revenue
FROM shown QUALIFY row_no <= 200
