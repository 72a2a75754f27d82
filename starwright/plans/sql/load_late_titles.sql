SELECT table_name, count(DISTINCT key) FILTER (
    NOT is_bad AND list_count(key) = len(key)
    AND movie_id IN (
        SELECT tconst FROM movie_updates
        WHERE (greatest(length(tconst), length(title_type), length(primary_title), length(original_title)) > 255
               OR start_year IN (FROM unreadable_texts) OR end_year IN (FROM unreadable_texts)
               OR runtime_minutes IN (FROM unreadable_texts)
               OR num_votes NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
        EXCEPT SELECT tconst FROM movies
    )
    AND (person_id IS NULL OR person_id IN (SELECT id FROM sound_keys WHERE table_name = 'dim_person'))
    AND (genre_id IS NULL OR genre_id::VARCHAR IN (SELECT id FROM sound_keys WHERE table_name = 'dim_genre'))
    AND (profession_id IS NULL
         OR profession_id::VARCHAR IN (SELECT id FROM sound_keys WHERE table_name = 'dim_profession'))
) AS rows_recovered
FROM star_tables LEFT JOIN offered_rows USING (table_name)
WHERE table_name IN ('bridge_movie_genres', 'bridge_movie_principals')
GROUP BY table_name
