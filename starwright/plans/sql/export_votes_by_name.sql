SELECT *, row_number() OVER (ORDER BY num_votes DESC NULLS LAST, name NULLS LAST) AS position
FROM (SELECT sum(num_votes)::BIGINT AS num_votes, name FROM person_route GROUP BY name)
