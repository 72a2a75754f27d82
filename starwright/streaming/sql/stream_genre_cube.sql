SELECT genre_name, count(*) AS link_count, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM current_titles JOIN genre_links USING (movie_id)
GROUP BY genre_name
