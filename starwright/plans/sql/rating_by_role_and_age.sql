SELECT nullif(profession, '') AS profession, (start_year - birth_year) // 10 * 10 AS age_band, count(*) AS credit_count,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM person_route JOIN professions USING (profession_id)
WHERE start_year >= birth_year
GROUP BY ALL
