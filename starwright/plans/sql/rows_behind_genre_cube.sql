SELECT movie_id, average_rating, num_votes, genre_name FROM genre_route
