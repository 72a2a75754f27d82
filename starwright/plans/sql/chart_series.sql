WITH counted_rows AS (
    SELECT 1 AS task, genre_name AS group_value, average_rating, NULL AS runtime_minutes FROM genre_route
    UNION ALL SELECT 2, start_year::VARCHAR, average_rating, NULL FROM titles
    UNION ALL SELECT 3, genre_name, average_rating, runtime_minutes FROM genre_route
    UNION ALL SELECT 4, birth_year::VARCHAR, average_rating, NULL FROM person_route WHERE birth_year IS NOT NULL
    UNION ALL SELECT 5, start_year::VARCHAR, average_rating, runtime_minutes
    FROM titles WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL
),
points AS (
    SELECT task, group_value, avg(average_rating) AS rating, sum(runtime_minutes) // count(runtime_minutes) AS runtime,
           round_even(sum(round(average_rating * 100)) / count(average_rating), 0) AS hundredths
    FROM counted_rows
    GROUP BY task, group_value
)
SELECT task, group_value, CASE WHEN task = 3 THEN runtime::VARCHAR ELSE group_value END AS x,
       CASE WHEN task = 5 THEN runtime::DOUBLE ELSE rating END AS y,
       CASE task WHEN 3 THEN group_value WHEN 5 THEN printf('%.2f', hundredths / 100) END AS label
FROM points
