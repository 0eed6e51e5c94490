-- Distinct non-NULL time texts the feed time rule cannot read, per feed.
SELECT feed, raw_text, count(*) AS rows FROM (
  SELECT 'geo' AS feed, "timestamp" AS raw_text FROM geo_feed
  UNION ALL SELECT 'user', date_joined FROM user_feed)
WHERE raw_text IS NOT NULL AND (CASE WHEN regexp_full_match(raw_text, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?$') THEN TRY_CAST(
         CASE WHEN regexp_matches(raw_text, '([+-]\d{2}:\d{2}|Z)$') THEN raw_text ELSE raw_text || '+00:00' END
       AS TIMESTAMPTZ) END) IS NULL
GROUP BY 1, 2
