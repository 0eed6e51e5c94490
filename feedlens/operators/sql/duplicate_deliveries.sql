-- Keys delivered more than once per feed, with copies and distinct versions.
WITH p AS (SELECT "index" AS k, count(*) AS c FROM pin_feed WHERE "index" IS NOT NULL
           GROUP BY "index", unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, category, _corrupt_record),
     g AS (SELECT ind AS k, count(*) AS c FROM geo_feed WHERE ind IS NOT NULL
           GROUP BY ind, "timestamp", latitude, longitude, country, _corrupt_record),
     u AS (SELECT ind AS k, count(*) AS c FROM user_feed WHERE ind IS NOT NULL
           GROUP BY ind, first_name, last_name, age, date_joined, _corrupt_record)
SELECT 'pin' AS feed, k AS post_key, sum(c)::BIGINT AS copies, count(*) AS versions FROM p GROUP BY k HAVING sum(c) > 1
UNION ALL
SELECT 'geo', k, sum(c)::BIGINT, count(*) FROM g GROUP BY k HAVING sum(c) > 1
UNION ALL
SELECT 'user', k, sum(c)::BIGINT, count(*) FROM u GROUP BY k HAVING sum(c) > 1
