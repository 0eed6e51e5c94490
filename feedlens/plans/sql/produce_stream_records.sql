-- Seeded draws (seed 100, 100000 draws, offsets 0-11000) and each feed's row at the drawn offset as a stream envelope.
WITH d AS (
  SELECT range AS draw, CAST(('0x' || substr(md5('100:' || range), 1, 8))::UBIGINT % 11001 AS BIGINT) AS "offset"
  FROM range(100000)),
pin_pos AS (SELECT *, row_number() OVER (ORDER BY "index") - 1 AS pos FROM pin_source),
geo_pos AS (SELECT *, row_number() OVER (ORDER BY ind) - 1 AS pos FROM geo_source),
user_pos AS (SELECT *, row_number() OVER (ORDER BY ind) - 1 AS pos FROM user_source)
SELECT d.draw, 'streaming-feedlens-pin' AS stream_name, CAST(s."index" AS BIGINT) AS post_key, CAST(json_object('StreamName', 'streaming-feedlens-pin', 'Data', json_object('index', s."index", 'unique_id', s."unique_id", 'title', s."title", 'description', s."description", 'poster_name', s."poster_name", 'follower_count', s."follower_count", 'tag_list', s."tag_list", 'is_image_or_video', s."is_image_or_video", 'image_src', s."image_src", 'downloaded', s."downloaded", 'save_location', s."save_location", 'category', s."category"), 'PartitionKey', CAST(s."index" AS VARCHAR)) AS VARCHAR) AS message
FROM d JOIN pin_pos s ON s.pos = d."offset"
UNION ALL
SELECT d.draw, 'streaming-feedlens-geo' AS stream_name, CAST(s."ind" AS BIGINT) AS post_key, CAST(json_object('StreamName', 'streaming-feedlens-geo', 'Data', json_object('ind', s."ind", 'timestamp', CASE WHEN s."timestamp" IS NULL THEN NULL ELSE strftime(timezone('UTC', s."timestamp"), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(s."timestamp") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s."timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END END, 'latitude', s."latitude", 'longitude', s."longitude", 'country', s."country"), 'PartitionKey', CAST(s."ind" AS VARCHAR)) AS VARCHAR) AS message
FROM d JOIN geo_pos s ON s.pos = d."offset"
UNION ALL
SELECT d.draw, 'streaming-feedlens-user' AS stream_name, CAST(s."ind" AS BIGINT) AS post_key, CAST(json_object('StreamName', 'streaming-feedlens-user', 'Data', json_object('ind', s."ind", 'first_name', s."first_name", 'last_name', s."last_name", 'age', s."age", 'date_joined', CASE WHEN s."date_joined" IS NULL THEN NULL ELSE strftime(timezone('UTC', s."date_joined"), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(s."date_joined") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s."date_joined") % 1000000 AS VARCHAR), 6, '0') ELSE '' END END), 'PartitionKey', CAST(s."ind" AS VARCHAR)) AS VARCHAR) AS message
FROM d JOIN user_pos s ON s.pos = d."offset"
