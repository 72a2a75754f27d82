WITH reaches AS (
    SELECT route, movie_id, coalesce(num_votes, 0) AS votes, count(*) AS times
    FROM (
        SELECT 'year' AS route, movie_id, num_votes FROM titles WHERE start_year IS NOT NULL
        UNION ALL SELECT 'genre', movie_id, num_votes FROM genre_route
        UNION ALL SELECT 'person', movie_id, num_votes FROM person_route
        UNION ALL SELECT 'profession', movie_id, num_votes FROM profession_route
    )
    GROUP BY ALL
)
SELECT route, count(movie_id) AS titles_reached, (SELECT count(*) FROM titles) - count(movie_id) AS titles_lost,
       coalesce(sum(times), 0)::BIGINT AS joined_rows, coalesce(sum(votes), 0)::BIGINT AS reached_votes,
       coalesce(sum(votes * times), 0)::BIGINT AS joined_votes
FROM (SELECT unnest(['year', 'genre', 'person', 'profession']) AS route) LEFT JOIN reaches USING (route)
GROUP BY route
