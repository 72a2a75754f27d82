SELECT principal_id, movie_id, ordering, person_id, job, characters, profession_id FROM credits
