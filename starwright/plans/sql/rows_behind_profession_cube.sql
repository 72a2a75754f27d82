SELECT movie_id, average_rating, num_votes, profession FROM profession_route
