SELECT profession, row_number() OVER (PARTITION BY profession ORDER BY num_votes DESC, person_id)::INT AS position,
       person_id, name, title_count, num_votes
FROM (
    SELECT person_id, name, count(*) AS title_count, coalesce(sum(num_votes), 0)::BIGINT AS num_votes
    FROM person_titles
    GROUP BY ALL
)
JOIN (SELECT DISTINCT * FROM profession_links WHERE profession IS NOT NULL) USING (person_id)
QUALIFY position <= 20
