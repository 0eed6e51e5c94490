-- Rows, NULLs and sentinel values per text column of each raw feed.
SELECT 'pin' AS feed, 'unique_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "unique_id" IS NULL) AS null_count, count(*) FILTER (WHERE "unique_id" IS NOT NULL AND ("unique_id" = '' OR contains("unique_id", 'Error') OR contains("unique_id", 'No') OR contains("unique_id", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "title" IS NULL) AS null_count, count(*) FILTER (WHERE "title" IS NOT NULL AND ("title" = '' OR contains("title", 'Error') OR contains("title", 'No') OR contains("title", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "description" IS NULL) AS null_count, count(*) FILTER (WHERE "description" IS NOT NULL AND ("description" = '' OR contains("description", 'Error') OR contains("description", 'No') OR contains("description", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'poster_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "poster_name" IS NULL) AS null_count, count(*) FILTER (WHERE "poster_name" IS NOT NULL AND ("poster_name" = '' OR contains("poster_name", 'Error') OR contains("poster_name", 'No') OR contains("poster_name", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'follower_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "follower_count" IS NULL) AS null_count, count(*) FILTER (WHERE "follower_count" IS NOT NULL AND ("follower_count" = '' OR contains("follower_count", 'Error') OR contains("follower_count", 'No') OR contains("follower_count", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'tag_list' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tag_list" IS NULL) AS null_count, count(*) FILTER (WHERE "tag_list" IS NOT NULL AND ("tag_list" = '' OR contains("tag_list", 'Error') OR contains("tag_list", 'No') OR contains("tag_list", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'is_image_or_video' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_image_or_video" IS NULL) AS null_count, count(*) FILTER (WHERE "is_image_or_video" IS NOT NULL AND ("is_image_or_video" = '' OR contains("is_image_or_video", 'Error') OR contains("is_image_or_video", 'No') OR contains("is_image_or_video", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'image_src' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "image_src" IS NULL) AS null_count, count(*) FILTER (WHERE "image_src" IS NOT NULL AND ("image_src" = '' OR contains("image_src", 'Error') OR contains("image_src", 'No') OR contains("image_src", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'save_location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "save_location" IS NULL) AS null_count, count(*) FILTER (WHERE "save_location" IS NOT NULL AND ("save_location" = '' OR contains("save_location", 'Error') OR contains("save_location", 'No') OR contains("save_location", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'pin' AS feed, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "category" IS NULL) AS null_count, count(*) FILTER (WHERE "category" IS NOT NULL AND ("category" = '' OR contains("category", 'Error') OR contains("category", 'No') OR contains("category", 'N/A'))) AS sentinel_count FROM pin_feed
UNION ALL
SELECT 'geo' AS feed, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ("timestamp" = '' OR contains("timestamp", 'Error') OR contains("timestamp", 'No') OR contains("timestamp", 'N/A'))) AS sentinel_count FROM geo_feed
UNION ALL
SELECT 'geo' AS feed, 'country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "country" IS NULL) AS null_count, count(*) FILTER (WHERE "country" IS NOT NULL AND ("country" = '' OR contains("country", 'Error') OR contains("country", 'No') OR contains("country", 'N/A'))) AS sentinel_count FROM geo_feed
UNION ALL
SELECT 'user' AS feed, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "first_name" IS NULL) AS null_count, count(*) FILTER (WHERE "first_name" IS NOT NULL AND ("first_name" = '' OR contains("first_name", 'Error') OR contains("first_name", 'No') OR contains("first_name", 'N/A'))) AS sentinel_count FROM user_feed
UNION ALL
SELECT 'user' AS feed, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "last_name" IS NULL) AS null_count, count(*) FILTER (WHERE "last_name" IS NOT NULL AND ("last_name" = '' OR contains("last_name", 'Error') OR contains("last_name", 'No') OR contains("last_name", 'N/A'))) AS sentinel_count FROM user_feed
UNION ALL
SELECT 'user' AS feed, 'date_joined' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "date_joined" IS NULL) AS null_count, count(*) FILTER (WHERE "date_joined" IS NOT NULL AND ("date_joined" = '' OR contains("date_joined", 'Error') OR contains("date_joined", 'No') OR contains("date_joined", 'N/A'))) AS sentinel_count FROM user_feed
