WITH RECURSIVE pieces AS (SELECT DISTINCT film_id, unnest(genre_names) AS piece FROM films),
names AS (
    SELECT lower(piece) AS name, first(piece ORDER BY uses DESC, piece) AS genre
    FROM (SELECT piece, count(*) AS uses FROM pieces GROUP BY piece) GROUP BY name
),
splits AS (
    SELECT name, first(sides ORDER BY place) AS sides
    FROM (
        SELECT name, place, list_transform(
            [name[:place - 1], name[place + 1:]],
            lambda side: regexp_replace(side, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ) AS sides
        FROM (SELECT name, unnest(range(2, length(name))) AS place FROM names) WHERE name[place] = '-'
    )
    WHERE sides[1] IN (SELECT name FROM names) AND sides[2] IN (SELECT name FROM names) GROUP BY name
),
parts AS (
    SELECT film_id, lower(piece) AS name FROM pieces
    UNION
    SELECT film_id, unnest(sides) FROM parts JOIN splits USING (name)
)
SELECT p.film_id, genre, own.piece IS NULL AS repaired
FROM parts p ANTI JOIN splits USING (name) JOIN names USING (name)
LEFT JOIN pieces own ON own.film_id = p.film_id AND own.piece = genre
