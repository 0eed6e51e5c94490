-- Joined rows per post year (2018-2022) and category.
SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category, count(*) AS category_count
FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
WHERE year(g."timestamp") BETWEEN 2018 AND 2022
GROUP BY 1, 2
