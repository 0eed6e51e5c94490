-- Joined rows per calendar month and category.
SELECT CAST(date_trunc('month', g."timestamp") AS DATE) AS post_month, p.category, count(*) AS posts
FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
WHERE g."timestamp" IS NOT NULL
GROUP BY 1, 2
