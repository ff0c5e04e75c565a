SELECT sort_by,
    row_number() OVER (PARTITION BY sort_by ORDER BY figure DESC, title, genres, letterboxd_rating, budget, revenue)
        AS row_no,
    (row_no + 199) // 200 AS page_no, title, genres, letterboxd_rating, budget, revenue
FROM (
    SELECT *, unnest(['letterboxd_rating', 'revenue', 'budget']) AS sort_by,
        unnest([letterboxd_rating, revenue, budget]) AS figure
    FROM published
)
