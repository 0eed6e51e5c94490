-- DuckDB statement over the table pin_feed: the cleaned post feed with whole-word sentinels.
SELECT CAST("index" AS BIGINT) AS ind, unique_id, title, description,
       CASE WHEN regexp_full_match(regexp_replace(follower_count, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$')
       THEN TRY_CAST(regexp_extract(regexp_replace(follower_count, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) END AS follower_count,
       poster_name, tag_list, is_image_or_video, image_src,
       regexp_extract(save_location, 'Local save in (.*)', 1) AS save_location,
       category
FROM (
SELECT "index",
       CASE WHEN unique_id = '' OR regexp_matches(unique_id, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE unique_id END AS unique_id,
       CASE WHEN title = '' OR regexp_matches(title, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE title END AS title,
       CASE WHEN description = '' OR regexp_matches(description, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE description END AS description,
       CASE WHEN poster_name = '' OR regexp_matches(poster_name, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE poster_name END AS poster_name,
       CASE WHEN follower_count = '' OR regexp_matches(follower_count, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE follower_count END AS follower_count,
       CASE WHEN tag_list = '' OR regexp_matches(tag_list, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE tag_list END AS tag_list,
       CASE WHEN is_image_or_video = '' OR regexp_matches(is_image_or_video, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE is_image_or_video END AS is_image_or_video,
       CASE WHEN image_src = '' OR regexp_matches(image_src, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE image_src END AS image_src,
       CASE WHEN save_location = '' OR regexp_matches(save_location, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE save_location END AS save_location,
       CASE WHEN category = '' OR regexp_matches(category, '(^|[^\p{L}\p{N}_])(Error|No|N/A)($|[^\p{L}\p{N}_])') THEN NULL ELSE category END AS category
FROM pin_feed
) sentinels_removed
