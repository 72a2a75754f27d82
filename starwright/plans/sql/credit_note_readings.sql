SELECT principal_id, job AS exported_job, CASE WHEN job NOT IN ('', '\N', 'NULL') THEN job END AS job,
       characters AS exported_characters,
       CASE WHEN characters NOT IN ('', '\N', 'NULL') THEN characters END AS characters
FROM movie_principals
