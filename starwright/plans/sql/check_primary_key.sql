SELECT table_name, key[1] AS key_1, key[2] AS key_2,
       CASE WHEN list_count(key) < len(key) THEN 'null_key' ELSE 'duplicate_key' END AS problem, count(*) AS row_count
FROM (
    SELECT 'movies' AS table_name, [nullif(tconst, '')] AS key FROM movies
    UNION ALL SELECT 'person_names', [nullif(nconst, '')] FROM person_names
    UNION ALL SELECT 'genres', [genre_id::VARCHAR] FROM genres
    UNION ALL SELECT 'professions', [profession_id::VARCHAR] FROM professions
    UNION ALL SELECT 'movie_principals', [principal_id::VARCHAR] FROM movie_principals
    UNION ALL SELECT 'movie_genres', [nullif(tconst, ''), genre_id::VARCHAR] FROM movie_genres
    UNION ALL SELECT 'name_professions', [nullif(nconst, ''), profession_id::VARCHAR] FROM name_professions
)
GROUP BY table_name, key
HAVING count(*) > 1 OR list_count(key) < len(key)
