-- Joined rows per strict age band and category.
SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '+50' END AS age_group,
       p.category, count(*) AS category_count
FROM clean_pin p JOIN clean_user u ON p.ind = u.ind
GROUP BY 1, 2
