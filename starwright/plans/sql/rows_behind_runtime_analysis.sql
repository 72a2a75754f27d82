SELECT movie_id, average_rating, num_votes, runtime_minutes, genre_name FROM genre_route
