-- The ten posters with the highest follower count on any post, ties to the smallest name.
SELECT CAST(row_number() OVER (ORDER BY max_follower_count DESC, poster_name) AS INTEGER) AS rank,
       poster_name, max_follower_count
FROM (SELECT poster_name, max(follower_count) AS max_follower_count FROM clean_pin
      WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL GROUP BY 1)
ORDER BY max_follower_count DESC, poster_name
LIMIT 10
