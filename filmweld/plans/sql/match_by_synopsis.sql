WITH described AS (
    SELECT entry_id, year, list_distinct(regexp_extract_all(lower(description), '[a-z0-9]+')) AS words FROM entries
),
overviews AS (
    SELECT film_id, year, list_distinct(regexp_extract_all(lower(overview), '[a-z0-9]+')) AS words FROM films
)
SELECT entry_id, film_id, len(list_intersect(d.words, o.words)) / len(list_distinct(d.words || o.words)) AS similarity
FROM described d JOIN overviews o USING (year)
WHERE len(d.words) >= 5 AND len(o.words) >= 5 AND similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY similarity DESC, film_id) = 1
