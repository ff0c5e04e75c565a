SELECT filter_id, title, genres, letterboxd_rating, budget, revenue FROM shown
