SELECT movie_id, movies.primary_title AS exported_primary_title, titles.primary_title,
       movies.average_rating AS exported_average_rating, titles.average_rating
FROM movies JOIN titles USING (src_pos)
