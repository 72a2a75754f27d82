SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, genre_name
FROM genre_route
GROUP BY ALL
