SELECT principal_id, position::INTEGER AS position, movie_id, person_id,
       dense_rank() OVER (ORDER BY character_name) AS character_id, character_name
FROM (
    SELECT principal_id, movie_id, person_id, unnest(names) AS character_name, generate_subscripts(names, 1) AS position
    FROM (
        SELECT *, CASE WHEN json_valid(characters) THEN
            CASE WHEN json_type(characters) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(characters, '$[*]'))
                      AND NOT regexp_matches(characters, ',\s*\]\s*$')
                 THEN from_json(characters, '["VARCHAR"]') END
        END AS names
        FROM (SELECT DISTINCT * FROM credits)
    )
)
WHERE character_name <> ''
