WITH checked AS (
    SELECT table_name, key,
           is_bad OR list_count(key) < len(key) OR count(*) OVER (PARTITION BY table_name, key) > 1
               OR movie_id IS NOT NULL AND movie_id NOT IN (SELECT tconst FROM movies)
               OR person_id IS NOT NULL AND person_id NOT IN (SELECT nconst FROM person_names)
               OR genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres)
               OR profession_id IS NOT NULL AND profession_id NOT IN (SELECT profession_id FROM professions) AS violates
    FROM offered_rows
),
counted AS (
    SELECT table_name, parents, count(key) AS rows_read, count(*) FILTER (violates) AS violating_rows
    FROM star_tables LEFT JOIN checked USING (table_name)
    GROUP BY ALL
),
decided AS (
    SELECT table_name, rows_read, violating_rows,
           CASE WHEN violating_rows > 0 THEN 'refused'
                WHEN list_has_any(parents, (SELECT list(table_name) FROM counted WHERE violating_rows > 0))
                    THEN 'blocked'
                ELSE 'loaded' END AS status
    FROM counted
)
SELECT *, CASE WHEN status = 'loaded' THEN rows_read ELSE 0 END AS rows_loaded FROM decided
