SELECT table_name, rows_read, bad_value, bad_reference,
       rows_read - bad_value - bad_reference - rows_loaded AS bad_key, rows_loaded
FROM (
    SELECT table_name, count(key) AS rows_read, count(*) FILTER (is_bad) AS bad_value,
           count(*) FILTER (is_dangling AND NOT is_bad) AS bad_reference,
           count(DISTINCT key) FILTER (NOT is_bad AND NOT is_dangling AND list_count(key) = len(key)) AS rows_loaded
    FROM star_tables LEFT JOIN judged_rows USING (table_name)
    GROUP BY table_name
)
