SELECT row_number() OVER (ORDER BY src_pos) AS fact_id, movie_id, start_year AS date_key, average_rating, num_votes
FROM titles
