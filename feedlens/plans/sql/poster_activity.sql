-- Per poster: rows, distinct posts, distinct categories and highest follower count.
SELECT poster_name, count(*) AS posts, count(DISTINCT ind) AS distinct_posts,
       count(DISTINCT category) AS categories, max(follower_count) AS max_follower_count
FROM clean_pin WHERE poster_name IS NOT NULL GROUP BY 1
