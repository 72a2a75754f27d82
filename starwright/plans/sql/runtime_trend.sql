SELECT start_year, avg(average_rating) AS average_rating,
       (sum(runtime_minutes) // count(runtime_minutes))::BIGINT AS average_runtime,
       row_number() OVER (ORDER BY start_year)::INT AS position
FROM titles
WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL
GROUP BY start_year
