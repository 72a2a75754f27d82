SELECT *, row_number() OVER (
    ORDER BY average_rating DESC NULLS LAST, num_votes DESC NULLS LAST, primary_title NULLS LAST
) AS position
FROM (
    SELECT sum(average_rating * 10) / (count(average_rating) * 10) AS average_rating,
           sum(num_votes)::BIGINT AS num_votes, primary_title
    FROM titles
    GROUP BY primary_title
)
