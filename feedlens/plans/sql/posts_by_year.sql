-- Joined rows per post year, 2018-2022.
SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, count(*) AS post_count
FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
WHERE year(g."timestamp") BETWEEN 2018 AND 2022
GROUP BY 1
