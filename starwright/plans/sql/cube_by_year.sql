SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, start_year AS year
FROM titles
WHERE start_year IS NOT NULL
GROUP BY ALL
