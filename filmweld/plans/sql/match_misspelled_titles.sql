WITH known AS (SELECT DISTINCT title_clean, year FROM films),
missing AS (
    SELECT title_clean, year, count(*) AS entries FROM entries ANTI JOIN known USING (title_clean, year)
    WHERE length(title_clean) >= 8 GROUP BY title_clean, year
)
SELECT m.title_clean AS rating_key, year, k.title_clean AS catalog_key,
    levenshtein(m.title_clean, k.title_clean)::INTEGER AS distance, entries
FROM missing m JOIN known k USING (year)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY rating_key, year ORDER BY distance, catalog_key) = 1
