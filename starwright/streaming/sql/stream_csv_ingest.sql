SELECT file_name, coalesce(ingested_rows, 0) AS ingested_rows, coalesce(malformed_lines, 0) AS malformed_lines,
       average_rating, num_votes
FROM (SELECT DISTINCT file_name FROM movie_csv_lines)
LEFT JOIN (SELECT file_name, count(*) AS malformed_lines FROM delivered_titles WHERE is_malformed GROUP BY ALL)
    USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS ingested_rows,
           avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
    FROM typed_deliveries
    GROUP BY file_name
) USING (file_name)
