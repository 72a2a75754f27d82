SELECT profession, (floor(start_year / 10) * 10)::INT AS decade, count(*) AS link_count,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM profession_route
GROUP BY ALL
