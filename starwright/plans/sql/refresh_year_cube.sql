SELECT start_year,
       count(*) FILTER (is_old) AS old_titles, avg(average_rating) FILTER (is_old) AS old_rating,
       sum(num_votes) FILTER (is_old)::BIGINT AS old_votes,
       count(*) FILTER (NOT is_old) AS new_titles, avg(average_rating) FILTER (NOT is_old) AS new_rating,
       sum(num_votes) FILTER (NOT is_old)::BIGINT AS new_votes
FROM (SELECT *, true AS is_old FROM titles UNION ALL SELECT *, false FROM current_titles)
GROUP BY start_year
