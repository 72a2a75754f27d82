WITH adult AS (SELECT movie_id FROM titles WHERE is_adult),
uncredited AS (
    SELECT person_id FROM credits JOIN persons USING (person_id)
    GROUP BY person_id HAVING bool_and((movie_id IN (FROM adult)) IS TRUE)
),
counts(table_name, rows_before, rows_deleted) AS (
    SELECT unnest(['dim_movie', 'fact_movie_data']), count(*), count(*) FILTER (is_adult) FROM titles
    UNION ALL SELECT 'bridge_movie_genres', count(*), count(*) FILTER (tconst IN (FROM adult)) FROM movie_genres
    UNION ALL SELECT 'bridge_movie_principals', count(*), count(*) FILTER (movie_id IN (FROM adult)) FROM credits
    UNION ALL SELECT 'dim_person', count(*), count(*) FILTER (person_id IN (FROM uncredited)) FROM persons
    UNION ALL SELECT 'bridge_principal_professions', count(*), count(*) FILTER (nconst IN (FROM uncredited))
              FROM name_professions
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
