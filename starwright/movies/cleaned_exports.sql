-- Definitions shared by the plain SQL statements of the jobs.
WITH
-- Every text that occurs as a year or a length, with its value if it is readable.
number_texts AS (
    SELECT cell, TRY_CAST(regexp_extract(cell, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER) AS number
    FROM (
        SELECT unnest([start_year, end_year, runtime_minutes]) AS cell FROM movies
        UNION SELECT unnest([start_year, end_year, runtime_minutes]) FROM movie_updates
        UNION SELECT unnest([birth_year, death_year]) FROM person_names
    )
),
unreadable_texts AS (SELECT cell FROM number_texts WHERE number IS NULL AND cell NOT IN ('', '\N', 'NULL')),
title_states AS (
    SELECT nullif(tconst, '') AS movie_id, nullif(title_type, '') AS title_type,
           nullif(primary_title, '') AS primary_title, nullif(original_title, '') AS original_title,
           is_adult <> 0 AS is_adult, started.number AS start_year, ended.number AS end_year,
           lasted.number AS runtime_minutes,
           CASE WHEN NOT isnan(average_rating) THEN average_rating END AS average_rating, num_votes,
           src_pos, update_id, changed_at, received_at
    FROM (SELECT * FROM movies UNION ALL BY NAME SELECT DISTINCT * FROM movie_updates) AS exported
    LEFT JOIN number_texts AS started ON started.cell = exported.start_year
    LEFT JOIN number_texts AS ended ON ended.cell = exported.end_year
    LEFT JOIN number_texts AS lasted ON lasted.cell = exported.runtime_minutes
),
titles AS (SELECT * FROM title_states WHERE update_id IS NULL),
updates AS (SELECT * FROM title_states WHERE update_id IS NOT NULL),
current_titles AS (
    SELECT * FROM title_states WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
calendar AS (SELECT CAST(unnest(range(min(start_year) - 5, max(start_year) + 6)) AS INTEGER) AS year FROM titles),
persons AS (
    SELECT nullif(nconst, '') AS person_id, nullif(primary_name, '') AS name, born.number AS birth_year,
           died.number AS death_year
    FROM person_names
    LEFT JOIN number_texts AS born ON born.cell = person_names.birth_year
    LEFT JOIN number_texts AS died ON died.cell = person_names.death_year
),
credits AS (
    SELECT principal_id, nullif(tconst, '') AS movie_id, ordering, nullif(nconst, '') AS person_id,
           CASE WHEN job NOT IN ('', '\N', 'NULL') THEN job END AS job,
           CASE WHEN characters NOT IN ('', '\N', 'NULL') THEN characters END AS characters, profession_id
    FROM movie_principals
),
genre_links AS (
    SELECT nullif(tconst, '') AS movie_id, nullif(genre_name, '') AS genre_name
    FROM movie_genres JOIN genres USING (genre_id)
),
profession_links AS (
    SELECT nullif(nconst, '') AS person_id, nullif(profession, '') AS profession
    FROM name_professions JOIN professions USING (profession_id)
),

-- The routes of the cubes, on which repeated links count again.
genre_route AS (SELECT * FROM titles JOIN genre_links USING (movie_id)),
person_route AS (SELECT * FROM titles JOIN credits USING (movie_id) JOIN persons USING (person_id)),
profession_route AS (SELECT * FROM titles JOIN credits USING (movie_id) JOIN profession_links USING (person_id)),

-- The same links, counted once.
title_genres AS (SELECT DISTINCT * FROM genre_route WHERE genre_name IS NOT NULL),
person_titles AS (SELECT DISTINCT person_id, name, movie_id, start_year, average_rating, num_votes FROM person_route),

-- The rows offered to a load: their table, key, whether a value is bad, and what they refer to.
offered_rows AS (
    SELECT * REPLACE (coalesce(is_bad, false) AS is_bad)
    FROM (
        SELECT 'dim_movie' AS table_name, [nullif(tconst, '')] AS key,
               greatest(length(tconst), length(title_type), length(primary_title), length(original_title)) > 255
                   OR start_year IN (FROM unreadable_texts) OR end_year IN (FROM unreadable_texts)
                   OR runtime_minutes IN (FROM unreadable_texts) AS is_bad
        FROM movies
        UNION ALL BY NAME
        SELECT 'dim_person' AS table_name, [nullif(nconst, '')] AS key,
               greatest(length(nconst), length(primary_name)) > 255
                   OR birth_year IN (FROM unreadable_texts) OR death_year IN (FROM unreadable_texts) AS is_bad
        FROM person_names
        UNION ALL BY NAME
        SELECT 'dim_date' AS table_name, [year::VARCHAR] AS key FROM calendar
        UNION ALL BY NAME
        SELECT 'dim_genre' AS table_name, [genre_id::VARCHAR] AS key, length(genre_name) > 255 AS is_bad FROM genres
        UNION ALL BY NAME
        SELECT 'dim_profession' AS table_name, [profession_id::VARCHAR] AS key, length(profession) > 255 AS is_bad
        FROM professions
        UNION ALL BY NAME
        SELECT 'fact_movie_data' AS table_name, [nullif(tconst, '')] AS key, nullif(tconst, '') AS movie_id,
               length(tconst) > 255 OR start_year IN (FROM unreadable_texts)
                   OR num_votes NOT BETWEEN -2147483648 AND 2147483647 AS is_bad
        FROM movies
        UNION ALL BY NAME
        SELECT 'bridge_movie_genres' AS table_name, [nullif(tconst, ''), genre_id::VARCHAR] AS key,
               nullif(tconst, '') AS movie_id, genre_id, length(tconst) > 255 AS is_bad
        FROM movie_genres
        UNION ALL BY NAME
        SELECT 'bridge_principal_professions' AS table_name, [nullif(nconst, ''), profession_id::VARCHAR] AS key,
               nullif(nconst, '') AS person_id, profession_id, length(nconst) > 255 AS is_bad
        FROM name_professions
        UNION ALL BY NAME
        SELECT 'bridge_movie_principals' AS table_name, [principal_id::VARCHAR] AS key, movie_id, person_id,
               profession_id,
               greatest(length(movie_id), length(person_id), length(job), length(characters)) > 255 AS is_bad
        FROM credits
    )
),
sound_keys AS (SELECT table_name, key[1] AS id FROM offered_rows WHERE NOT is_bad AND table_name LIKE 'dim%'),
judged_rows AS (
    SELECT *, coalesce(
        movie_id NOT IN (SELECT id FROM sound_keys WHERE table_name = 'dim_movie') AND movie_id IS NOT NULL
        OR person_id NOT IN (SELECT id FROM sound_keys WHERE table_name = 'dim_person') AND person_id IS NOT NULL
        OR genre_id::VARCHAR NOT IN (SELECT id FROM sound_keys WHERE table_name = 'dim_genre') AND genre_id IS NOT NULL
        OR profession_id::VARCHAR NOT IN (SELECT id FROM sound_keys WHERE table_name = 'dim_profession')
            AND profession_id IS NOT NULL,
        false) AS is_dangling
    FROM offered_rows
),
star_tables(table_name, parents) AS (
    VALUES ('dim_movie', []), ('dim_person', []), ('dim_date', []), ('dim_genre', []), ('dim_profession', []),
           ('fact_movie_data', ['dim_movie', 'dim_date']), ('bridge_movie_genres', ['dim_movie', 'dim_genre']),
           ('bridge_movie_principals', ['dim_movie', 'dim_person', 'dim_profession']),
           ('bridge_principal_professions', ['dim_person', 'dim_profession'])
),

-- Delivered CSV lines. `cells` is null on a malformed line.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] END AS fields
    FROM movie_csv_lines
    WHERE line_text <> ''
),
data_lines AS (
    SELECT line.file_name, line.line_no, header.fields AS names,
           CASE WHEN len(line.fields) = len(header.fields) THEN line.fields END AS cells
    FROM split_lines AS line
    LEFT JOIN split_lines AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1
),
delivered_titles AS (
    SELECT file_name, line_no, cells IS NULL AS is_malformed,
           cells[list_position(names, 'tconst')] AS tconst,
           cells[list_position(names, 'title_type')] AS title_type,
           cells[list_position(names, 'primary_title')] AS primary_title,
           cells[list_position(names, 'original_title')] AS original_title,
           cells[list_position(names, 'is_adult')] AS is_adult,
           cells[list_position(names, 'start_year')] AS start_year,
           cells[list_position(names, 'end_year')] AS end_year,
           cells[list_position(names, 'runtime_minutes')] AS runtime_minutes,
           cells[list_position(names, 'average_rating')] AS average_rating,
           cells[list_position(names, 'num_votes')] AS num_votes,
           '^ *([+-]?[0-9]+)(\.[0-9]+)? *$' AS plain_decimal
    FROM data_lines
),
typed_deliveries AS (
    SELECT file_name, line_no, tconst, title_type, primary_title, original_title,
           CASE WHEN is_adult IN ('True', 'False') THEN is_adult = 'True'
                ELSE TRY_CAST(regexp_extract(is_adult, plain_decimal) AS DOUBLE) <> 0 END AS is_adult,
           TRY_CAST(regexp_extract(start_year, plain_decimal, 1) AS INTEGER) AS start_year,
           TRY_CAST(regexp_extract(end_year, plain_decimal, 1) AS INTEGER) AS end_year,
           TRY_CAST(regexp_extract(runtime_minutes, plain_decimal, 1) AS INTEGER) AS runtime_minutes,
           TRY_CAST(regexp_extract(average_rating, plain_decimal) AS DOUBLE) AS average_rating,
           TRY_CAST(regexp_extract(num_votes, plain_decimal, 1) AS BIGINT) AS num_votes
    FROM delivered_titles
    WHERE NOT is_malformed
)
