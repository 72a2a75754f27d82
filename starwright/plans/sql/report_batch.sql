SELECT task, group_value, avg(average_rating) AS average_rating,
       (sum(runtime_minutes) // count(runtime_minutes))::BIGINT AS average_runtime
FROM (
    SELECT 1 AS task, genre_name AS group_value, average_rating, NULL AS runtime_minutes FROM genre_route
    UNION ALL SELECT 2, start_year::VARCHAR, average_rating, NULL FROM titles
    UNION ALL SELECT 3, genre_name, average_rating, runtime_minutes FROM genre_route
    UNION ALL SELECT 4, birth_year::VARCHAR, average_rating, NULL FROM person_route WHERE birth_year IS NOT NULL
    UNION ALL SELECT 5, start_year::VARCHAR, average_rating, runtime_minutes
    FROM titles WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL
)
GROUP BY task, group_value
