WITH dated AS (SELECT *, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS changed_in FROM title_states),
month_ends AS (
    SELECT *
    FROM (SELECT DISTINCT changed_in AS month_start FROM dated WHERE changed_in IS NOT NULL)
    JOIN dated ON changed_in IS NULL OR changed_in <= month_start
    QUALIFY row_number() OVER (
        PARTITION BY month_start, movie_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT month_start, genre_name, count(*) AS link_count,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM month_ends JOIN genre_links USING (movie_id)
GROUP BY ALL
