SELECT user_name, date_joined, max(age) AS age, count(DISTINCT ind) AS posts,
       min(g.first_at) AS first_post, max(g.last_at) AS last_post
FROM clean_user
LEFT JOIN (SELECT ind, min(timestamp) AS first_at, max(timestamp) AS last_at FROM clean_geo WHERE ind IS NOT NULL GROUP BY ind) g USING (ind)
WHERE user_name <> '' AND date_joined IS NOT NULL
GROUP BY user_name, date_joined
