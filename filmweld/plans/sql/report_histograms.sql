SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY letterboxd_rating) AS row_no, letterboxd_rating,
    count(*) AS films
FROM shown GROUP BY filter_id, letterboxd_rating
