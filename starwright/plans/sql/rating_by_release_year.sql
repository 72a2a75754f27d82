SELECT *, row_number() OVER (ORDER BY round(average_rating, 9) DESC NULLS LAST, start_year NULLS LAST)::INT AS position
FROM (SELECT avg(average_rating) AS average_rating, start_year FROM titles GROUP BY start_year)
