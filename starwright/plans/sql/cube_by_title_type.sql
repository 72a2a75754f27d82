SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, title_type
FROM titles
GROUP BY ALL
