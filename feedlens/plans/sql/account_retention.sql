WITH accounts AS (
  SELECT DISTINCT user_name, date_joined, year(date_joined) AS join_year, ind FROM clean_user
  WHERE user_name <> '' AND date_joined IS NOT NULL
)
SELECT CAST(a.join_year AS INT) AS join_year, CAST(year(g."timestamp") AS INT) AS post_year,
       (SELECT count(DISTINCT (b.user_name, b.date_joined)) FROM accounts b WHERE b.join_year = a.join_year) AS accounts,
       count(DISTINCT (a.user_name, a.date_joined)) AS active_accounts
FROM accounts a JOIN clean_geo g ON g.ind = a.ind AND g."timestamp" >= a.date_joined
GROUP BY a.join_year, year(g."timestamp")
