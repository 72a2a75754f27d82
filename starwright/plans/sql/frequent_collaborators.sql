SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_titles,
       avg(a.average_rating) AS average_rating
FROM person_titles AS a JOIN person_titles AS b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY ALL
HAVING count(*) >= 3
