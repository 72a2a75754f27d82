WITH cells AS (
    SELECT 'movies' AS table_name, *
    FROM (UNPIVOT (SELECT tconst AS row_id, * EXCLUDE (is_adult, average_rating, src_pos, num_votes),
                          num_votes::VARCHAR AS num_votes
                   FROM movies) ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    SELECT 'person_names', * FROM (UNPIVOT (SELECT nconst AS row_id, * FROM person_names) ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    SELECT 'movie_principals', *
    FROM (UNPIVOT (SELECT principal_id::VARCHAR AS row_id, tconst, nconst, job, characters FROM movie_principals)
          ON COLUMNS(* EXCLUDE row_id))
    UNION ALL SELECT 'genres', genre_id::VARCHAR, 'genre_name', genre_name FROM genres
    UNION ALL SELECT 'professions', profession_id::VARCHAR, 'profession', profession FROM professions
    UNION ALL SELECT 'movie_genres', tconst, 'tconst', tconst FROM movie_genres
    UNION ALL SELECT 'name_professions', nconst, 'nconst', nconst FROM name_professions
)
SELECT table_name, row_id, name AS column_name,
       CASE WHEN name NOT IN ('start_year', 'end_year', 'runtime_minutes', 'birth_year', 'death_year', 'num_votes')
                THEN CASE WHEN length(value) > 255 THEN 'too_long' END
            WHEN value IN ('', '\N', 'NULL') THEN NULL
            WHEN NOT regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'not_a_number'
            WHEN TRY_CAST(split_part(value, '.', 1) AS INTEGER) IS NULL THEN 'out_of_range' END AS problem
FROM cells
WHERE problem IS NOT NULL
