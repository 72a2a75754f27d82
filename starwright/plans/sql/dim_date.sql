SELECT year, year AS date_key FROM calendar
