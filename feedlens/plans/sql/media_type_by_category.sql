-- Rows per category and media type.
SELECT category, is_image_or_video, count(*) AS posts FROM clean_pin GROUP BY 1, 2
