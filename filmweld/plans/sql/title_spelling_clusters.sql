WITH RECURSIVE spellings AS (
    SELECT title_clean, year, count(*) AS uses
    FROM (
        SELECT DISTINCT title_clean, year, film_id FROM films
        UNION ALL SELECT title_clean, year, entry_id FROM entries
    )
    WHERE title_clean IS NOT NULL AND year IS NOT NULL GROUP BY title_clean, year
),
links AS (
    SELECT year, a.title_clean, b.title_clean AS other, b.uses FROM spellings a JOIN spellings b USING (year)
    WHERE length(a.title_clean) >= 8 AND length(b.title_clean) >= 8 AND levenshtein(a.title_clean, b.title_clean) = 1
),
reached AS (
    SELECT *, title_clean AS member, uses AS member_uses FROM spellings
    UNION
    SELECT r.title_clean, r.year, r.uses, l.other, l.uses
    FROM reached r JOIN links l ON l.title_clean = r.member AND l.year = r.year
)
SELECT title_clean, year, uses, first(member ORDER BY member_uses DESC, member) AS canonical_key,
    count(*) AS cluster_size
FROM reached GROUP BY title_clean, year, uses
