SELECT sum(num_votes)::BIGINT AS num_votes, avg(average_rating) AS average_rating, genre_name
FROM genre_route
GROUP BY genre_name
