WITH crews AS (SELECT movie_id, person_id, count(*) OVER (PARTITION BY movie_id) AS size FROM person_titles)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM crews AS a JOIN crews AS b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING shared_people >= 4 AND overlap >= 0.5
