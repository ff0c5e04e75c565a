-- The raw tables with typed columns, and the intermediate results that several statements share.
WITH RECURSIVE
change_log AS (
    SELECT * FROM catalog_changes WHERE op IN ('upsert', 'delete')
),
last_changes AS (
    SELECT * FROM change_log
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY coalesce(changed_at, received_at) DESC, change_id DESC) = 1
),
edited_catalog AS (
    SELECT DISTINCT film_id, title, genres, budget, revenue, release_date, 'kept' AS origin
    FROM film_catalog WHERE film_id NOT IN (SELECT film_id FROM last_changes)
    UNION ALL
    SELECT film_id, title, genres, budget, revenue, release_date,
        CASE WHEN film_id IN (SELECT film_id FROM film_catalog) THEN 'updated' ELSE 'inserted' END
    FROM last_changes WHERE op = 'upsert'
),
film_rows AS (
    SELECT * EXCLUDE (genres, budget, revenue),
        nullif(trim(regexp_replace(lower(title), '[^a-z0-9 ]', '', 'g')), '') AS title_clean,
        nullif(trim(regexp_replace(lower(original_title), '[^a-z0-9 ]', '', 'g')), '') AS original_clean,
        nullif(regexp_extract(release_date, '[0-9]{4}'), '')::INTEGER AS year,
        replace(genres, '|', ', ') AS genres,
        list_distinct(list_transform(
            regexp_split_to_array(coalesce(raw.genres, ''), '[|,]'),
            lambda piece: nullif(regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
        )) AS genre_names,
        try_cast(trunc(try_cast(regexp_extract(budget, '^[0-9]+([.][0-9]+)?$') AS DOUBLE)) AS BIGINT) AS budget,
        try_cast(trunc(try_cast(regexp_extract(revenue, '^[0-9]+([.][0-9]+)?$') AS DOUBLE)) AS BIGINT) AS revenue
    FROM (
        SELECT 'catalog' AS taken_from, * FROM film_catalog
        UNION ALL BY NAME SELECT DISTINCT 'distinct_catalog' AS taken_from, * FROM film_catalog
        UNION ALL BY NAME SELECT 'edited_catalog' AS taken_from, * FROM edited_catalog
        UNION ALL BY NAME SELECT DISTINCT 'upserts' AS taken_from, * FROM change_log WHERE op = 'upsert'
    ) raw
),
films AS (SELECT * FROM film_rows WHERE taken_from = 'catalog'),
funded AS (SELECT * FROM films WHERE budget >= 1000 AND revenue >= 1000),
ratings AS (
    SELECT * EXCLUDE (rating), rating AS raw_rating,
        nullif(trim(regexp_replace(lower(name), '[^a-z0-9 ]', '', 'g')), '') AS title_clean,
        nullif(regexp_extract(date, '[0-9]{4}'), '')::INTEGER AS year,
        try_cast(regexp_extract(trim(replace(rating, ',', '.'), ' '), '^[0-9]+([.][0-9]+)?$') AS DOUBLE) AS number,
        CASE WHEN number <= 5 THEN number END AS rating
    FROM film_ratings
),
entries AS (SELECT DISTINCT * FROM ratings),
rated AS (SELECT * FROM entries WHERE rating IS NOT NULL AND title_clean IS NOT NULL AND year IS NOT NULL),
survivors AS (
    SELECT taken_from, title, genres, rating AS letterboxd_rating, budget, revenue
    FROM film_rows JOIN rated USING (title_clean, year)
    WHERE budget >= 1000 AND revenue >= 1000
    QUALIFY row_number() OVER (
        PARTITION BY taken_from, title ORDER BY year, budget DESC, revenue DESC, rating DESC, genres NULLS LAST
    ) = 1
),
exported AS (
    SELECT replace(replace(title, '\\', ''), '"', '''') AS title, genres, letterboxd_rating, budget, revenue
    FROM survivors WHERE taken_from = 'catalog'
),
published AS (
    SELECT title, genres, numbers[1] AS letterboxd_rating, numbers[2] AS budget, numbers[3] AS revenue,
        (list_count(texts) - list_count(numbers))::INTEGER AS unreadable_values,
        list_distinct(list_transform(
            string_split(coalesce(genres, ''), ','),
            lambda piece: nullif(regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
        )) AS genre_names
    FROM (
        SELECT title, genres, [letterboxd_rating, budget, revenue] AS texts,
            list_transform([letterboxd_rating, budget, revenue], lambda spelled: CASE
                WHEN regexp_full_match(spelled, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(trim(spelled) AS DOUBLE)) THEN try_cast(trim(spelled) AS DOUBLE)
            END) AS numbers
        FROM published_films
    )
),
in_range AS (
    SELECT *,
        CASE sort_by WHEN 'revenue' THEN revenue WHEN 'budget' THEN budget ELSE letterboxd_rating END
            * CASE WHEN sort_ascending THEN 1 ELSE -1 END AS sort_key
    FROM published JOIN report_filters ON letterboxd_rating IS NOT NULL
        AND (min_rating IS NULL OR isnan(min_rating) OR letterboxd_rating >= min_rating)
        AND (max_rating IS NULL OR isnan(max_rating) OR letterboxd_rating <= max_rating)
),
shown AS (
    SELECT * FROM in_range WHERE coalesce(len(selected_genres), 0) = 0 OR list_has_any(selected_genres, genre_names)
),
csv_files AS (
    SELECT file_id, folder_id, file_path,
        regexp_replace(file_text, '^\x{FEFF}?(\r?\n)*', '') || chr(13) || chr(10) AS body,
        regexp_full_match(body, '(("([^"]|"")*"|[^",\n][^,\n]*|)(,|\r?\n))*') AS readable
    FROM input_files WHERE file_path LIKE '%.csv'
),
csv_lines AS (
    SELECT file_id, readable, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (
        SELECT file_id, readable, list_filter(
            list_transform(
                regexp_extract_all(body, '(("([^"]|"")*"|[^",\n][^,\n]*|),)*("([^"]|"")*"|[^",\n][^,\n]*|)\r?\n'),
                lambda line: regexp_replace(line, '\r?\n$', '')
            ),
            lambda line: line <> ''
        ) AS lines
        FROM csv_files
        WHERE regexp_matches(body, '^(("([^"]|"")*"|[^",\n][^,\n]*|),)*("([^"]|"")*"|[^",\n][^,\n]*|)\r?\n')
    )
),
csv_fields AS (
    SELECT file_id, readable, record_no, list_transform(
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM csv_lines
),
csv_headers AS (
    SELECT file_id, readable, fields AS header, list_transform(fields, lambda field: lower(field)) AS lowered,
        coalesce(
            list_position(lowered, 'title'), list_position(lowered, 'name'), list_position(lowered, 'movie'),
            list_position(lowered, 'original_title'), 1
        ) AS catalog_title,
        coalesce(
            list_position(lowered, 'film'), list_position(lowered, 'title'), list_position(lowered, 'name'), 1
        ) AS ratings_title,
        coalesce(
            list_position(lowered, 'release_date'), list_position(lowered, 'released'),
            list_position(lowered, 'release'), list_position(lowered, 'year'), list_position(lowered, 'date')
        ) AS date_column,
        coalesce(list_position(lowered, 'rating'), list_position(lowered, 'score')) AS rating_column,
        list_position(lowered, 'budget') AS budget_column,
        list_position(lowered, 'revenue') AS revenue_column,
        list_position(lowered, 'genres') AS genres_column
    FROM csv_fields WHERE record_no = 0
),
csv_records AS (
    SELECT * FROM csv_fields JOIN csv_headers USING (file_id, readable) WHERE readable AND record_no > 0
),
csv_names AS (
    SELECT folder_id, file_path, lower(regexp_extract(file_path, '[^/]*$')) AS name,
        row_number() OVER (PARTITION BY folder_id ORDER BY file_path) AS place
    FROM csv_files
),
guesses AS (
    SELECT folder_id, count(*) AS csv_files,
        coalesce(min(file_path) FILTER (regexp_matches(name, 'million|movies')), min(file_path)) AS catalog_path,
        coalesce(min(file_path) FILTER (regexp_matches(name, 'letterbox|lb|movies')), min(file_path)) AS ratings_path,
        min(file_path) FILTER (name LIKE '%tmdb%') AS catalog_site,
        min(file_path) FILTER (name LIKE '%letterboxd%') AS ratings_site
    FROM csv_names GROUP BY folder_id
),
walk AS (
    SELECT folder_id, 0::BIGINT AS place, catalog_path, ratings_path, false AS ended
    FROM guesses WHERE catalog_path = ratings_path AND (catalog_site IS NULL OR ratings_site IS NULL)
    UNION ALL
    SELECT w.folder_id, n.place,
        CASE WHEN regexp_matches(name, 'movie|millions') THEN file_path ELSE catalog_path END,
        CASE WHEN regexp_matches(name, 'movie|millions') OR file_path = catalog_path THEN ratings_path
            ELSE file_path END,
        NOT regexp_matches(name, 'movie|millions') AND file_path <> catalog_path
    FROM walk w JOIN csv_names n ON n.folder_id = w.folder_id AND n.place = w.place + 1
    WHERE NOT ended
),
sources AS (
    SELECT g.folder_id, csv_files,
        coalesce(w.catalog_path, if(g.catalog_path = g.ratings_path, catalog_site, g.catalog_path)) AS catalog_path,
        coalesce(w.ratings_path, if(g.catalog_path = g.ratings_path, ratings_site, g.ratings_path)) AS ratings_path
    FROM guesses g
    LEFT JOIN (SELECT * FROM walk QUALIFY place = max(place) OVER (PARTITION BY folder_id)) w USING (folder_id)
),
landed AS (
    SELECT s.folder_id, if(file_path = catalog_path, 'catalog', 'ratings') AS source, record_no, file_id,
        fields[if(source = 'catalog', catalog_title, ratings_title)] AS title,
        fields[date_column] AS date_text,
        CASE WHEN source = 'catalog' THEN fields[genres_column] END AS genres,
        CASE WHEN source = 'catalog' THEN fields[budget_column] END AS budget,
        CASE WHEN source = 'catalog' THEN fields[revenue_column] END AS revenue,
        CASE WHEN source = 'ratings' THEN fields[rating_column] END AS rating,
        date_column, budget_column, revenue_column
    FROM sources s
    JOIN csv_files f ON f.folder_id = s.folder_id AND file_path IN (catalog_path, ratings_path)
    JOIN csv_records USING (file_id)
    WHERE catalog_path <> ratings_path
),
csv_cells AS (
    SELECT file_id, column_no, column_name, fields[column_no] AS value
    FROM (
        SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
        FROM csv_headers WHERE readable
    ) LEFT JOIN csv_records USING (file_id)
),
column_types AS (
    SELECT file_id, column_no, column_name, count(value) AS filled_values,
        CASE count(value)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(value AS INTEGER)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) THEN 'int'
            WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            WHEN count(try_cast(value AS DATE))
                FILTER (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001') THEN 'date'
            WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type
    FROM csv_cells GROUP BY file_id, column_no, column_name
)
