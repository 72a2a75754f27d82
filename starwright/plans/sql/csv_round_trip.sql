SELECT principal_id, nullif(tconst, '') AS tconst, ordering, nullif(nconst, '') AS nconst, nullif(job, '') AS job,
       nullif(characters, '') AS characters, profession_id
FROM movie_principals
