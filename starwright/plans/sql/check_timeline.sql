SELECT 'title_ends_before_start' AS problem, movie_id AS row_id, start_year AS from_year, end_year AS to_year
FROM titles WHERE end_year < start_year
UNION ALL
SELECT 'death_before_birth', person_id, birth_year, death_year FROM persons WHERE death_year < birth_year
UNION ALL
SELECT DISTINCT 'credit_before_birth', principal_id::VARCHAR, birth_year, start_year
FROM person_route WHERE start_year < birth_year
