WITH timed AS (
  SELECT poster_name, follower_count, timezone('UTC', "timestamp") AS at,
         CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM clean_pin_scaled_followers JOIN geo_source USING (ind)
  WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL AND "timestamp" IS NOT NULL
), months AS (
  SELECT poster_name, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM timed GROUP BY poster_name
), followed AS (
  SELECT m.poster_name, m.month, count(*) FILTER (t.month = m.month) AS posts,
         max({'at': t.at, 'followers': t.follower_count}).followers AS followers
  FROM months m JOIN timed t ON t.poster_name = m.poster_name AND t.month <= m.month
  GROUP BY m.poster_name, m.month
)
SELECT poster_name, month, posts, followers,
       followers - lag(followers) OVER (PARTITION BY poster_name ORDER BY month) AS change
FROM followed
