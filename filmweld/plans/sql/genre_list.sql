SELECT genre, row_number() OVER (ORDER BY genre) AS row_no, count(*) AS films
FROM (SELECT unnest(genre_names) AS genre FROM published) GROUP BY genre
