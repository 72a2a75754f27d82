SELECT primary_title, original_title, movie_id FROM titles
