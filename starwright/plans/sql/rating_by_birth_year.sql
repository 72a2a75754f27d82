SELECT birth_year, avg(average_rating) AS average_rating, row_number() OVER (ORDER BY birth_year)::INT AS position
FROM person_route
WHERE birth_year IS NOT NULL
GROUP BY birth_year
