SELECT principal_id, movie_id, title_type, start_year, average_rating, num_votes,
       person_id, name, birth_year, profession
FROM person_route JOIN profession_links USING (person_id)
