SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_day, title_type, count(*) AS update_count,
       count(DISTINCT movie_id) AS title_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_count
FROM updates
GROUP BY ALL
