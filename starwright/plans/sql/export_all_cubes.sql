SELECT dimension, member, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM (
    SELECT 'year' AS dimension, start_year::VARCHAR AS member, average_rating, num_votes
    FROM titles WHERE start_year IS NOT NULL
    UNION ALL SELECT 'title_type', title_type::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'primary_title', primary_title::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'original_title', original_title::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'is_adult', is_adult::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'start_year', start_year::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'end_year', end_year::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'runtime_minutes', runtime_minutes::VARCHAR, average_rating, num_votes FROM titles
    UNION ALL SELECT 'genre_name', genre_name::VARCHAR, average_rating, num_votes FROM genre_route
    UNION ALL SELECT 'name', name::VARCHAR, average_rating, num_votes FROM person_route
    UNION ALL SELECT 'birth_year', birth_year::VARCHAR, average_rating, num_votes FROM person_route
    UNION ALL SELECT 'death_year', death_year::VARCHAR, average_rating, num_votes FROM person_route
    UNION ALL SELECT 'profession', profession::VARCHAR, average_rating, num_votes FROM profession_route
)
GROUP BY ALL
