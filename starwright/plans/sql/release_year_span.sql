SELECT min(start_year) AS first_year, max(start_year) AS last_year FROM titles
