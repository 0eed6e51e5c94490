-- Every source row as its topic message {"records":[{"value":ROW}]}, app id 'feedlens'.
SELECT 'feedlens.pin' AS topic, CAST(s."index" AS BIGINT) AS post_key, CAST(json_object('records', json_array(json_object('value', json_object('index', s."index", 'unique_id', s."unique_id", 'title', s."title", 'description', s."description", 'poster_name', s."poster_name", 'follower_count', s."follower_count", 'tag_list', s."tag_list", 'is_image_or_video', s."is_image_or_video", 'image_src', s."image_src", 'downloaded', s."downloaded", 'save_location', s."save_location", 'category', s."category")))) AS VARCHAR) AS message FROM pin_source s
UNION ALL
SELECT 'feedlens.geo' AS topic, CAST(s."ind" AS BIGINT) AS post_key, CAST(json_object('records', json_array(json_object('value', json_object('ind', s."ind", 'timestamp', CASE WHEN s."timestamp" IS NULL THEN NULL ELSE strftime(timezone('UTC', s."timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(s."timestamp") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s."timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END END, 'latitude', s."latitude", 'longitude', s."longitude", 'country', s."country")))) AS VARCHAR) AS message FROM geo_source s
UNION ALL
SELECT 'feedlens.user' AS topic, CAST(s."ind" AS BIGINT) AS post_key, CAST(json_object('records', json_array(json_object('value', json_object('ind', s."ind", 'first_name', s."first_name", 'last_name', s."last_name", 'age', s."age", 'date_joined', CASE WHEN s."date_joined" IS NULL THEN NULL ELSE strftime(timezone('UTC', s."date_joined"), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(s."date_joined") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s."date_joined") % 1000000 AS VARCHAR), 6, '0') ELSE '' END END)))) AS VARCHAR) AS message FROM user_source s
