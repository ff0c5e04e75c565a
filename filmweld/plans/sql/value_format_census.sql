WITH cells AS (
    SELECT column_name, value FROM film_catalog UNPIVOT (value FOR column_name IN (budget, revenue, release_date))
    UNION ALL
    SELECT column_name, value FROM film_ratings UNPIVOT (value FOR column_name IN (date, rating))
)
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS total_rows,
    count(*) FILTER (CASE
        WHEN column_name LIKE '%date' THEN regexp_matches(value, '[0-9]{4}')
        WHEN column_name = 'rating'
            THEN try_cast(regexp_extract(trim(replace(value, ',', '.'), ' '), '^[0-9]+([.][0-9]+)?$') AS DOUBLE) <= 5
        ELSE try_cast(regexp_extract(value, '^[0-9]+([.][0-9]+)?$') AS DOUBLE) < 2 ** 63
    END) AS accepted_rows,
    min(value) AS example
FROM cells GROUP BY column_name, shape
