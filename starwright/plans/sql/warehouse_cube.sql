SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, start_year AS year, title_type,
       nullif(genre_name, '') AS genre_name
FROM titles
JOIN (
    SELECT DISTINCT movie_id, genre_id FROM judged_rows WHERE table_name = 'bridge_movie_genres' AND NOT is_dangling
) USING (movie_id)
JOIN genres USING (genre_id)
WHERE start_year IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM judged_rows WHERE table_name = 'fact_movie_data' AND NOT is_bad)
GROUP BY ALL
