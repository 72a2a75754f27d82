WITH loaded AS (
    SELECT DISTINCT table_name, key, movie_id, person_id, genre_id FROM judged_rows WHERE NOT is_bad AND NOT is_dangling
),
facts AS (
    SELECT movie_id, average_rating FROM titles
    WHERE movie_id IN (SELECT movie_id FROM loaded WHERE table_name = 'fact_movie_data')
)
SELECT 1 AS task, nullif(genre_name, '') AS group_value, count(*) AS link_count, avg(average_rating) AS average_rating
FROM loaded JOIN facts USING (movie_id) JOIN genres USING (genre_id)
WHERE table_name = 'bridge_movie_genres'
GROUP BY ALL
UNION ALL
SELECT 4, birth_year::VARCHAR, count(*), avg(average_rating)
FROM loaded JOIN facts USING (movie_id) JOIN persons USING (person_id)
WHERE table_name = 'bridge_movie_principals' AND birth_year IS NOT NULL
GROUP BY ALL
