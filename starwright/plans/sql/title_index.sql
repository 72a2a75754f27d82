SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, primary_title,
       row_number() OVER (ORDER BY primary_title NULLS LAST) AS position
FROM titles
GROUP BY primary_title
