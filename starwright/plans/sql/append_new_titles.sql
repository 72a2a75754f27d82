SELECT (SELECT count(*) FROM titles) + row_number() OVER (ORDER BY received_at, update_id) AS fact_id, movie_id,
       start_year AS date_key, average_rating, num_votes
FROM (
    SELECT * FROM updates ANTI JOIN titles USING (movie_id)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY received_at, update_id) = 1
)
