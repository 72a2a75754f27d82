SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'movie_genres' AS table_name, 'tconst' AS column_name, tconst AS missing_value
    FROM movie_genres ANTI JOIN movies USING (tconst)
    UNION ALL SELECT 'movie_genres', 'genre_id', genre_id::VARCHAR
    FROM movie_genres ANTI JOIN genres USING (genre_id)
    UNION ALL SELECT 'movie_principals', 'tconst', tconst
    FROM movie_principals ANTI JOIN movies USING (tconst)
    UNION ALL SELECT 'movie_principals', 'nconst', nconst
    FROM movie_principals ANTI JOIN person_names USING (nconst)
    UNION ALL SELECT 'movie_principals', 'profession_id', profession_id::VARCHAR
    FROM movie_principals ANTI JOIN professions USING (profession_id)
    UNION ALL SELECT 'name_professions', 'nconst', nconst
    FROM name_professions ANTI JOIN person_names USING (nconst)
    UNION ALL SELECT 'name_professions', 'profession_id', profession_id::VARCHAR
    FROM name_professions ANTI JOIN professions USING (profession_id)
)
WHERE missing_value <> ''
GROUP BY ALL
