WITH checked AS (
    SELECT file_name, line_no, tconst AS movie_id,
           CASE WHEN is_malformed THEN 'malformed'
                WHEN greatest(length(tconst), length(title_type), length(primary_title), length(original_title)) > 255
                    OR list_bool_or([
                        cell NOT IN ('\N', 'NULL') AND TRY_CAST(regexp_extract(cell, plain_decimal, 1) AS INT) IS NULL
                        FOR cell IN [start_year, end_year, runtime_minutes, nullif(nullif(is_adult, 'True'), 'False')]
                    ]) THEN 'bad_value'
                WHEN tconst IS NULL THEN 'null_key'
                WHEN tconst IN (SELECT tconst FROM movies) THEN 'duplicate_key' END AS refusal
    FROM delivered_titles
)
SELECT file_name, line_no, movie_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN row_number() OVER (PARTITION BY movie_id, refusal ORDER BY file_name, line_no) > 1 THEN 'duplicate_key'
            ELSE 'loaded' END AS status
FROM checked
