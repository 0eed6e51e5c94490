-- Feed rows that differ from the source row of the same key, with the differing columns.
SELECT f."index", list_filter([
    CASE WHEN f.unique_id IS NOT DISTINCT FROM s.unique_id THEN NULL ELSE 'unique_id' END,
    CASE WHEN f.title IS NOT DISTINCT FROM s.title THEN NULL ELSE 'title' END,
    CASE WHEN f.description IS NOT DISTINCT FROM s.description THEN NULL ELSE 'description' END,
    CASE WHEN f.poster_name IS NOT DISTINCT FROM s.poster_name THEN NULL ELSE 'poster_name' END,
    CASE WHEN f.follower_count IS NOT DISTINCT FROM s.follower_count THEN NULL ELSE 'follower_count' END,
    CASE WHEN f.tag_list IS NOT DISTINCT FROM s.tag_list THEN NULL ELSE 'tag_list' END,
    CASE WHEN f.is_image_or_video IS NOT DISTINCT FROM s.is_image_or_video THEN NULL ELSE 'is_image_or_video' END,
    CASE WHEN f.image_src IS NOT DISTINCT FROM s.image_src THEN NULL ELSE 'image_src' END,
    CASE WHEN CAST(f.downloaded AS BIGINT) IS NOT DISTINCT FROM CAST(s.downloaded AS BIGINT) THEN NULL ELSE 'downloaded' END,
    CASE WHEN f.save_location IS NOT DISTINCT FROM s.save_location THEN NULL ELSE 'save_location' END,
    CASE WHEN f.category IS NOT DISTINCT FROM s.category THEN NULL ELSE 'category' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM pin_feed f JOIN pin_source s ON f."index" = s."index"
WHERE len(list_filter([
    f.unique_id IS DISTINCT FROM s.unique_id, f.title IS DISTINCT FROM s.title,
    f.description IS DISTINCT FROM s.description, f.poster_name IS DISTINCT FROM s.poster_name,
    f.follower_count IS DISTINCT FROM s.follower_count, f.tag_list IS DISTINCT FROM s.tag_list,
    f.is_image_or_video IS DISTINCT FROM s.is_image_or_video, f.image_src IS DISTINCT FROM s.image_src,
    CAST(f.downloaded AS BIGINT) IS DISTINCT FROM CAST(s.downloaded AS BIGINT),
    f.save_location IS DISTINCT FROM s.save_location, f.category IS DISTINCT FROM s.category
  ], lambda x: x)) > 0
