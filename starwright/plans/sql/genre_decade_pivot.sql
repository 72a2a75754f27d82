SELECT genre_name,
       avg(average_rating) FILTER (start_year < 1980) AS before_1980,
       avg(average_rating) FILTER (start_year BETWEEN 1980 AND 1989) AS in_1980s,
       avg(average_rating) FILTER (start_year BETWEEN 1990 AND 1999) AS in_1990s,
       avg(average_rating) FILTER (start_year BETWEEN 2000 AND 2009) AS in_2000s,
       avg(average_rating) FILTER (start_year BETWEEN 2010 AND 2019) AS in_2010s,
       avg(average_rating) FILTER (start_year >= 2020) AS from_2020,
       avg(average_rating) FILTER (start_year IS NULL) AS year_unknown,
       avg(average_rating) AS all_years
FROM genre_route
GROUP BY genre_name
