SELECT title_type, genre_name, count(*) AS link_count, avg(average_rating) AS average_rating,
       max(genre_route.average_rating) AS best_rating, sum(num_votes)::BIGINT AS num_votes
FROM genre_route
WHERE num_votes >= 100 AND average_rating IS NOT NULL
GROUP BY title_type, genre_name
HAVING count(*) >= 3
