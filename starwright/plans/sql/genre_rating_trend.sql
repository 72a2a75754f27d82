SELECT grid.genre_name, year, count(*) FILTER (start_year = year) AS link_count,
       avg(link.average_rating) FILTER (start_year = year) AS average_rating, avg(link.average_rating) AS moving_rating
FROM (
    SELECT DISTINCT nullif(genre_name, '') AS genre_name, unnest((SELECT list(year) FROM calendar)) AS year FROM genres
) AS grid
LEFT JOIN genre_route AS link
    ON link.genre_name IS NOT DISTINCT FROM grid.genre_name AND start_year BETWEEN year - 4 AND year
GROUP BY ALL
