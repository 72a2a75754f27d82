WITH states AS (
    SELECT *, row(title_type, primary_title, start_year, end_year, runtime_minutes) AS tracked
    FROM title_states
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY update_id DESC) = 1
),
openings AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST)
)
SELECT movie_id, row_number() OVER in_time::INT AS version_no, changed_at AT TIME ZONE 'UTC' AS valid_from,
       lead(changed_at) OVER in_time AT TIME ZONE 'UTC' AS valid_to,
       title_type, primary_title, start_year, end_year, runtime_minutes
FROM openings
WINDOW in_time AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST)
