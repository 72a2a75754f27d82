SELECT genre_name, link_count, CASE WHEN both_vary THEN correlation END AS correlation,
       CASE WHEN both_vary THEN slope END AS slope
FROM (
    SELECT genre_name, count(*) AS link_count, corr(average_rating, runtime_minutes) AS correlation,
           regr_slope(average_rating, runtime_minutes) AS slope,
           count(DISTINCT average_rating) > 1 AND count(DISTINCT runtime_minutes) > 1 AS both_vary
    FROM genre_route
    WHERE average_rating IS NOT NULL AND runtime_minutes IS NOT NULL
    GROUP BY genre_name
)
