SELECT row_number() OVER (ORDER BY src_pos) AS fact_id, movie_id, start_year AS date_key, average_rating, num_votes,
       movie_id AS movie_id_2, title_type, primary_title, original_title, is_adult, start_year, end_year,
       runtime_minutes, start_year AS year, start_year AS date_key_2, NULL::VARCHAR AS note
FROM titles
QUALIFY start_year IS NOT NULL
