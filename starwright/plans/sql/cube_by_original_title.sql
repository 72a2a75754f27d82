SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, original_title
FROM titles
GROUP BY ALL
