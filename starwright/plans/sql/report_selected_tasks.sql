SELECT 1 AS position, 4 AS task, 'written' AS status, count(DISTINCT birth_year) AS row_count FROM person_route
UNION ALL
SELECT 2, 9, 'unknown', NULL
UNION ALL
SELECT 3, 1, 'written', count(*) FROM (SELECT DISTINCT genre_name FROM genre_route)
