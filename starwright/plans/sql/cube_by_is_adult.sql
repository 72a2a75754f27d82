SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, is_adult
FROM titles
GROUP BY ALL
