SELECT movie_id, average_rating, num_votes, year FROM titles JOIN calendar ON start_year = year
