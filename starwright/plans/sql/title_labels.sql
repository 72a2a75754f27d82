SELECT movie_id, printf('%.2f', average_rating) AS rating_label, start_year::VARCHAR AS year_label FROM titles
