SELECT DISTINCT principal_id, movie_id, person_id,
       CASE WHEN greatest(length(movie_id), length(person_id), length(job), length(characters)) > 255 THEN 'bad_value'
            WHEN movie_id IS NOT NULL AND movie_id NOT IN (SELECT tconst FROM movies) THEN 'unknown_title'
            WHEN person_id IS NOT NULL AND person_id NOT IN (SELECT nconst FROM person_names) THEN 'unknown_person'
            WHEN profession_id IS NOT NULL AND profession_id NOT IN (SELECT profession_id FROM professions)
                THEN 'unknown_profession'
            ELSE 'loaded' END AS status
FROM credits
