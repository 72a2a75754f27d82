SELECT genre_name,
       row_number() OVER (PARTITION BY genre_name ORDER BY average_rating DESC, num_votes DESC, movie_id)::INT
           AS position,
       movie_id, primary_title, average_rating, num_votes
FROM title_genres
WHERE num_votes >= 100 AND average_rating IS NOT NULL
QUALIFY position <= 250
