-- Lower median follower count per join year (2015-2020) over users matched to posts by exact name.
SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year,
       CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM clean_user u JOIN clean_pin p ON u.user_name = p.poster_name
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
