SELECT genre_name, count(*) AS title_count, sum(share) AS title_share,
       sum(share * coalesce(num_votes, 0)) AS allocated_votes,
       sum(average_rating * num_votes) FILTER (num_votes > 0)
           / sum(num_votes) FILTER (num_votes > 0 AND average_rating IS NOT NULL) AS vote_weighted_rating
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS share FROM title_genres)
GROUP BY genre_name
