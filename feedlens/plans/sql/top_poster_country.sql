-- The country whose top poster has the most followers, ties to the smallest country.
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
