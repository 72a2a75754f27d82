SELECT movie_id, title_type, primary_title, start_year, runtime_minutes, average_rating, num_votes,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN movie_id IN (SELECT movie_id FROM titles) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM current_titles
