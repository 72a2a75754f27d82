SELECT 'dim_genre' AS table_name, genre_id AS member_id, nullif(genre_name, '') AS member_name FROM genres
UNION ALL
SELECT 'dim_profession', profession_id, nullif(profession, '') FROM professions
