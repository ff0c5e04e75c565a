WITH RECURSIVE film_labels AS (
    SELECT DISTINCT film_id, year, unnest([title_clean, original_clean]) AS label FROM films
),
links AS (SELECT DISTINCT a.film_id, b.film_id AS other FROM film_labels a JOIN film_labels b USING (label, year)),
reached AS (
    SELECT DISTINCT film_id, film_id AS member FROM films
    UNION
    SELECT r.film_id, l.other FROM reached r JOIN links l ON l.film_id = r.member
)
SELECT film_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY film_id
