-- User rows per join year, 2015-2020.
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, count(*) AS number_users_joined
FROM clean_user
WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
