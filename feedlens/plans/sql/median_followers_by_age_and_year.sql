-- Lower median follower count per catch-all age band and join year over name-matched pairs.
SELECT CASE WHEN u.age <= 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '+50' END AS age_group,
       CAST(year(u.date_joined) AS INTEGER) AS post_year,
       CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM clean_user u JOIN clean_pin p ON u.user_name = p.poster_name
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1, 2
