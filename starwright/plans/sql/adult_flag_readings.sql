SELECT tconst AS movie_id, is_adult AS exported_is_adult, is_adult <> 0 AS is_adult FROM movies
