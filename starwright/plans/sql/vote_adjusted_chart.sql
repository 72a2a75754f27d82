SELECT *, row_number() OVER (ORDER BY adjusted_rating DESC, movie_id)::INT AS position
FROM (
    SELECT movie_id, primary_title, average_rating, num_votes,
           (average_rating * num_votes + avg(average_rating) OVER () * 1000) / (num_votes + 1000) AS adjusted_rating
    FROM titles
    WHERE average_rating IS NOT NULL AND num_votes > 0
)
QUALIFY position <= 250
