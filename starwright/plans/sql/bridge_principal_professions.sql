SELECT nullif(nconst, '') AS person_id, profession_id FROM name_professions
