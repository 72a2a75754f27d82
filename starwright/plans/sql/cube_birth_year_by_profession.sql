SELECT avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes, birth_year, profession
FROM profession_route JOIN persons USING (person_id)
GROUP BY ALL
