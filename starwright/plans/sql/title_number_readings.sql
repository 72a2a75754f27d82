SELECT movie_id, movies.start_year AS exported_start_year, titles.start_year,
       movies.end_year AS exported_end_year, titles.end_year,
       movies.runtime_minutes AS exported_runtime_minutes, titles.runtime_minutes
FROM movies JOIN titles USING (src_pos)
