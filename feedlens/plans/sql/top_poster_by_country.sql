-- Per country, the poster of the joined row with the largest follower count (NULL lowest), ties to the smallest name.
SELECT country, poster_name, follower_count FROM (
  SELECT g.country, p.poster_name, p.follower_count,
         row_number() OVER (PARTITION BY g.country
                            ORDER BY p.follower_count DESC NULLS LAST, p.poster_name ASC NULLS LAST) AS r
  FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind)
WHERE r = 1
