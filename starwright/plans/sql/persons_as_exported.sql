SELECT nconst AS person_id, primary_name AS name, birth_year, death_year FROM person_names
