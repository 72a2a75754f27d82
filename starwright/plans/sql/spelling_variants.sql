SELECT dimension, member AS spelling, uses AS row_count,
       first(member) OVER (alike ORDER BY uses DESC, member) AS commonest_spelling
FROM (
    SELECT dimension, member, count(*) AS uses
    FROM (
        SELECT 'title_type' AS dimension, title_type AS member FROM titles
        UNION ALL SELECT 'primary_title', primary_title FROM titles
        UNION ALL SELECT 'original_title', original_title FROM titles
        UNION ALL SELECT 'genre_name', genre_name FROM genres
        UNION ALL SELECT 'name', name FROM persons
        UNION ALL SELECT 'profession', profession FROM professions
    )
    WHERE member <> ''
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY dimension, lower(trim(member, ' ')))
QUALIFY count(*) OVER alike > 1
