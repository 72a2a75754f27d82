SELECT person_id, name, count(*) AS title_count, min(start_year) AS first_year, max(start_year) AS last_year,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes,
       first(movie_id ORDER BY title.average_rating DESC, title.num_votes DESC NULLS LAST, movie_id)
           FILTER (title.average_rating IS NOT NULL) AS best_movie_id
FROM person_titles AS title
GROUP BY person_id, name
