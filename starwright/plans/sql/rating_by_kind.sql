SELECT avg(average_rating) AS average_rating, title_type FROM titles GROUP BY title_type
