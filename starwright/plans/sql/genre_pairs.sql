WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre_name) AS genre_titles FROM title_genres)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS title_count,
       count(*) * (SELECT count(DISTINCT movie_id) FROM title_genres) / (a.genre_titles * b.genre_titles) AS lift,
       avg(a.average_rating) AS average_rating
FROM sized AS a JOIN sized AS b ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name, a.genre_titles, b.genre_titles
