WITH ranked AS (
    SELECT birth_year, average_rating,
           rank() OVER (ORDER BY birth_year) + (count(*) OVER (PARTITION BY birth_year) - 1) / 2 AS year_rank,
           rank() OVER (ORDER BY average_rating) + (count(*) OVER (PARTITION BY average_rating) - 1) / 2 AS rating_rank
    FROM person_route
    WHERE birth_year IS NOT NULL AND average_rating IS NOT NULL
)
SELECT credit_count, CASE WHEN both_vary THEN pearson END AS pearson, CASE WHEN both_vary THEN spearman END AS spearman
FROM (
    SELECT count(*) AS credit_count, corr(birth_year, average_rating) AS pearson,
           corr(year_rank, rating_rank) AS spearman,
           count(DISTINCT birth_year) > 1 AND count(DISTINCT average_rating) > 1 AS both_vary
    FROM ranked
)
