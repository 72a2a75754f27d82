WITH chosen AS (SELECT * FROM titles WHERE title_type = 'feature' AND num_votes >= 100),
genre_pairs AS (
    SELECT DISTINCT tconst, genre_id FROM movie_genres JOIN genres USING (genre_id) JOIN chosen ON tconst = movie_id
),
crew AS (
    SELECT DISTINCT credits.* FROM credits JOIN chosen USING (movie_id)
    WHERE (person_id IS NULL OR person_id IN (SELECT person_id FROM persons))
      AND (profession_id IS NULL OR profession_id IN (SELECT profession_id FROM professions))
),
profession_pairs AS (
    SELECT DISTINCT nconst, profession_id FROM name_professions JOIN professions USING (profession_id)
    WHERE nconst IN (SELECT person_id FROM crew)
)
SELECT unnest(['dim_movie', 'fact_movie_data']) AS table_name, movie_id AS key_1, NULL::VARCHAR AS key_2 FROM chosen
UNION SELECT 'dim_date', unnest(range(min(start_year) - 5, max(start_year) + 6))::VARCHAR, NULL FROM chosen
UNION SELECT 'bridge_movie_genres', tconst, genre_id::VARCHAR FROM genre_pairs
UNION SELECT 'dim_genre', genre_id::VARCHAR, NULL FROM genre_pairs
UNION SELECT 'bridge_movie_principals', principal_id::VARCHAR, NULL FROM crew
UNION SELECT 'dim_person', person_id, NULL FROM crew WHERE person_id IS NOT NULL
UNION SELECT 'bridge_principal_professions', nconst, profession_id::VARCHAR FROM profession_pairs
UNION SELECT 'dim_profession', profession_id::VARCHAR, NULL FROM crew WHERE profession_id IS NOT NULL
UNION SELECT 'dim_profession', profession_id::VARCHAR, NULL FROM profession_pairs
