-- Rows stored by each of the ten daily reports.
SELECT 'top_category_by_country' AS report, count(*) AS rows FROM (
    WITH counts AS (
      SELECT g.country, p.category, count(*) AS category_count
      FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
      GROUP BY g.country, p.category)
    SELECT country, category, category_count FROM (
      SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r FROM counts)
    WHERE r = 1
) top_category_by_country_rows
UNION ALL
SELECT 'category_counts_by_year' AS report, count(*) AS rows FROM (
    SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category, count(*) AS category_count
    FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
    WHERE year(g."timestamp") BETWEEN 2018 AND 2022
    GROUP BY 1, 2
) category_counts_by_year_rows
UNION ALL
SELECT 'top_poster_by_country' AS report, count(*) AS rows FROM (
    SELECT country, poster_name, follower_count FROM (
      SELECT g.country, p.poster_name, p.follower_count,
             row_number() OVER (PARTITION BY g.country
                                ORDER BY p.follower_count DESC NULLS LAST, p.poster_name ASC NULLS LAST) AS r
      FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind)
    WHERE r = 1
) top_poster_by_country_rows
UNION ALL
SELECT 'top_poster_country' AS report, count(*) AS rows FROM (
    WITH best AS (
      SELECT country, poster_name, follower_count FROM (
        SELECT g.country, p.poster_name, p.follower_count,
               row_number() OVER (PARTITION BY g.country
                                  ORDER BY p.follower_count DESC NULLS LAST, p.poster_name ASC NULLS LAST) AS r
        FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind)
      WHERE r = 1)
    SELECT country, follower_count FROM best
    ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST
    LIMIT 1
) top_poster_country_rows
UNION ALL
SELECT 'top_category_by_age' AS report, count(*) AS rows FROM (
    WITH counts AS (
      SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
                  WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '+50' END AS age_group,
             p.category, count(*) AS category_count
      FROM clean_pin p JOIN clean_user u ON p.ind = u.ind
      GROUP BY 1, 2)
    SELECT age_group, category, category_count FROM (
      SELECT *, row_number() OVER (PARTITION BY age_group
                                   ORDER BY category_count DESC, category ASC NULLS LAST) AS r FROM counts)
    WHERE r = 1
) top_category_by_age_rows
UNION ALL
SELECT 'median_followers_by_age' AS report, count(*) AS rows FROM (
    SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
                WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '+50' END AS age_group,
           CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
    FROM clean_pin p JOIN clean_user u ON p.ind = u.ind
    GROUP BY 1
) median_followers_by_age_rows
UNION ALL
SELECT 'users_joined_by_year' AS report, count(*) AS rows FROM (
    SELECT CAST(year(date_joined) AS INTEGER) AS post_year, count(*) AS number_users_joined
    FROM clean_user
    WHERE year(date_joined) BETWEEN 2015 AND 2020
    GROUP BY 1
) users_joined_by_year_rows
UNION ALL
SELECT 'posts_by_year' AS report, count(*) AS rows FROM (
    SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, count(*) AS post_count
    FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
    WHERE year(g."timestamp") BETWEEN 2018 AND 2022
    GROUP BY 1
) posts_by_year_rows
UNION ALL
SELECT 'median_followers_by_join_year' AS report, count(*) AS rows FROM (
    SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year,
           CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
    FROM clean_user u JOIN clean_pin p ON u.user_name = p.poster_name
    WHERE year(u.date_joined) BETWEEN 2015 AND 2020
    GROUP BY 1
) median_followers_by_join_year_rows
UNION ALL
SELECT 'median_followers_by_age_and_year' AS report, count(*) AS rows FROM (
    SELECT CASE WHEN u.age <= 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
                WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '+50' END AS age_group,
           CAST(year(u.date_joined) AS INTEGER) AS post_year,
           CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
    FROM clean_user u JOIN clean_pin p ON u.user_name = p.poster_name
    WHERE year(u.date_joined) BETWEEN 2015 AND 2020
    GROUP BY 1, 2
) median_followers_by_age_and_year_rows
