SELECT grouping(title_type, decade)::INT AS rolled_up, genre_name, title_type, decade, count(*) AS title_count,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM (SELECT *, (floor(start_year / 10) * 10)::INT AS decade FROM title_genres)
GROUP BY genre_name, CUBE (title_type, decade)
UNION ALL
SELECT (4 + grouping(title_type, decade))::INT, NULL, title_type, decade, count(*),
       avg(average_rating), sum(num_votes)::BIGINT
FROM (SELECT *, (floor(start_year / 10) * 10)::INT AS decade FROM titles)
GROUP BY CUBE (title_type, decade)
HAVING count(*) > 0
