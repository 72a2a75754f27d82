SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, title_type, birth_year
FROM person_route
GROUP BY ALL
