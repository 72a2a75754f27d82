SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, runtime_minutes
FROM titles
GROUP BY ALL
