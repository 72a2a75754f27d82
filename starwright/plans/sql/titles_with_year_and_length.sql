SELECT movie_id, start_year, runtime_minutes, average_rating
FROM titles
WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL
