-- DuckDB statement over the table pin_feed: the cleaned post feed (substring sentinels, literal follower counts).
SELECT CAST("index" AS BIGINT) AS ind, unique_id, title, description,
       CASE WHEN regexp_full_match(regexp_replace(follower_count, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$')
       THEN TRY_CAST(regexp_extract(regexp_replace(follower_count, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) END AS follower_count,
       poster_name, tag_list, is_image_or_video, image_src,
       regexp_extract(save_location, 'Local save in (.*)', 1) AS save_location,
       category
FROM (
SELECT "index",
       CASE WHEN unique_id = '' OR (contains(unique_id, 'Error') OR contains(unique_id, 'No') OR contains(unique_id, 'N/A')) THEN NULL ELSE unique_id END AS unique_id,
       CASE WHEN title = '' OR (contains(title, 'Error') OR contains(title, 'No') OR contains(title, 'N/A')) THEN NULL ELSE title END AS title,
       CASE WHEN description = '' OR (contains(description, 'Error') OR contains(description, 'No') OR contains(description, 'N/A')) THEN NULL ELSE description END AS description,
       CASE WHEN poster_name = '' OR (contains(poster_name, 'Error') OR contains(poster_name, 'No') OR contains(poster_name, 'N/A')) THEN NULL ELSE poster_name END AS poster_name,
       CASE WHEN follower_count = '' OR (contains(follower_count, 'Error') OR contains(follower_count, 'No') OR contains(follower_count, 'N/A')) THEN NULL ELSE follower_count END AS follower_count,
       CASE WHEN tag_list = '' OR (contains(tag_list, 'Error') OR contains(tag_list, 'No') OR contains(tag_list, 'N/A')) THEN NULL ELSE tag_list END AS tag_list,
       CASE WHEN is_image_or_video = '' OR (contains(is_image_or_video, 'Error') OR contains(is_image_or_video, 'No') OR contains(is_image_or_video, 'N/A')) THEN NULL ELSE is_image_or_video END AS is_image_or_video,
       CASE WHEN image_src = '' OR (contains(image_src, 'Error') OR contains(image_src, 'No') OR contains(image_src, 'N/A')) THEN NULL ELSE image_src END AS image_src,
       CASE WHEN save_location = '' OR (contains(save_location, 'Error') OR contains(save_location, 'No') OR contains(save_location, 'N/A')) THEN NULL ELSE save_location END AS save_location,
       CASE WHEN category = '' OR (contains(category, 'Error') OR contains(category, 'No') OR contains(category, 'N/A')) THEN NULL ELSE category END AS category
FROM pin_feed
) sentinels_removed
