SELECT *, row_number() OVER (ORDER BY round(average_rating, 9) DESC NULLS LAST, genre_name NULLS LAST)::INT AS position
FROM (SELECT avg(average_rating) AS average_rating, genre_name FROM genre_route GROUP BY genre_name)
