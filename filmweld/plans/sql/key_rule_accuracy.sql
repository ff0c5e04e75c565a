WITH rules(match_on, tolerance) AS (VALUES ('title_year', 0), ('nearby_year', 2), ('title', NULL)),
judged AS (
    SELECT match_on, is_match, EXISTS (
        SELECT 1 FROM films c JOIN entries r USING (title_clean)
        WHERE c.film_id = l.film_id AND r.entry_id = l.entry_id
            AND (tolerance IS NULL OR abs(c.year - r.year) <= tolerance)
    ) AS accepted
    FROM rules LEFT JOIN match_labels l ON is_match IS NOT NULL
)
SELECT match_on, count(*) FILTER (accepted AND is_match) AS true_matches,
    count(*) FILTER (accepted AND NOT is_match) AS false_matches,
    count(*) FILTER (NOT accepted AND is_match) AS missed_matches,
    true_matches / nullif(true_matches + false_matches, 0) AS precision,
    true_matches / nullif(true_matches + missed_matches, 0) AS recall
FROM judged GROUP BY match_on
