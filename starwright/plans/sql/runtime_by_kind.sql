SELECT (sum(runtime_minutes) // count(runtime_minutes))::BIGINT AS average_runtime, title_type FROM titles GROUP BY ALL
