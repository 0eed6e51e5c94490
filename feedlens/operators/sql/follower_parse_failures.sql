-- Raw follower texts whose literal and scaled readings differ, with row counts.
WITH t AS (
  SELECT follower_count AS follower_text, count(*) AS rows FROM pin_feed
  WHERE follower_count IS NOT NULL AND follower_count <> ''
    AND NOT (contains(follower_count, 'Error') OR contains(follower_count, 'No') OR contains(follower_count, 'N/A'))
  GROUP BY 1),
r AS (
  SELECT follower_text,
    CASE WHEN regexp_full_match(regexp_replace(follower_text, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$')
         THEN TRY_CAST(regexp_extract(regexp_replace(follower_text, 'k', '000', 'g'), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) END AS literal_value,
    CASE WHEN regexp_full_match(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$') THEN
         TRY_CAST(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 1) AS BIGINT)
           * CASE lower(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 3)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END
         + CASE lower(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 3))
             WHEN 'k' THEN CAST(rpad(substr(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 2), 1, 3), 3, '0') AS BIGINT)
             WHEN 'm' THEN CAST(rpad(substr(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 2), 1, 6), 6, '0') AS BIGINT)
             WHEN 'b' THEN CAST(rpad(substr(regexp_extract(follower_text, '^\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*$', 2), 1, 9), 9, '0') AS BIGINT)
             ELSE 0 END
    END AS scaled_value,
    rows
  FROM t)
SELECT follower_text, literal_value, scaled_value, rows FROM r
WHERE CAST(literal_value AS BIGINT) IS DISTINCT FROM scaled_value
