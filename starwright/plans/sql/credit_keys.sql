SELECT principal_id, row_number() OVER (ORDER BY principal_id) AS credit_key FROM credits GROUP BY principal_id
