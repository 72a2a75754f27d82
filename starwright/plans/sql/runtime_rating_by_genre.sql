SELECT genre_name, avg(average_rating) AS average_rating,
       (sum(runtime_minutes) // count(runtime_minutes))::BIGINT AS average_runtime
FROM genre_route
GROUP BY genre_name
