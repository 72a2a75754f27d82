SELECT 'dim_movie' AS table_name, count(*) AS row_count,
       8 * count(*) - count(movie_id) - count(title_type) - count(primary_title) - count(original_title)
           - count(is_adult) - count(start_year) - count(end_year) - count(runtime_minutes) AS null_cells
FROM titles
UNION ALL
SELECT 'fact_movie_data', count(*),
       4 * count(*) - count(movie_id) - count(start_year) - count(average_rating) - count(num_votes)
FROM titles
UNION ALL
SELECT 'dim_date', count(*), 0 FROM calendar
UNION ALL
SELECT 'dim_genre', count(*), count(*) - count(nullif(genre_name, '')) FROM genres
UNION ALL
SELECT 'dim_profession', count(*), count(*) - count(nullif(profession, '')) FROM professions
UNION ALL
SELECT 'dim_person', count(*), 4 * count(*) - count(person_id) - count(name) - count(birth_year) - count(death_year)
FROM persons
UNION ALL
SELECT 'bridge_movie_genres', count(*), 2 * count(*) - count(nullif(tconst, '')) - count(genre_id) FROM movie_genres
UNION ALL
SELECT 'bridge_principal_professions', count(*), 2 * count(*) - count(nullif(nconst, '')) - count(profession_id)
FROM name_professions
UNION ALL
SELECT 'bridge_movie_principals', count(*),
       6 * count(*) - count(movie_id) - count(ordering) - count(person_id) - count(job) - count(characters)
           - count(profession_id)
FROM credits
