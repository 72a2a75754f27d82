SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, genre_name, profession
FROM profession_route JOIN genre_links USING (movie_id)
GROUP BY ALL
