SELECT movie_id, update_id, changed_at AT TIME ZONE 'UTC' AS changed_at, average_rating, num_votes
FROM current_titles
WHERE update_id IS NOT NULL
