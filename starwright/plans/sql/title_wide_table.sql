SELECT movie_id, primary_title, start_year, average_rating, num_votes, genre_list,
       coalesce(person_count, 0) AS person_count, top_billed
FROM titles
LEFT JOIN (
    SELECT movie_id, string_agg(genre_name, '|' ORDER BY genre_name) AS genre_list FROM title_genres GROUP BY movie_id
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, count(DISTINCT person_id) AS person_count,
           first(name ORDER BY ordering NULLS LAST, principal_id) AS top_billed
    FROM person_route
    GROUP BY movie_id
) USING (movie_id)
