-- DuckDB statement over the table geo_feed: the cleaned location feed (times as UTC).
SELECT ind, country, [latitude, longitude] AS coordinates,
       CASE WHEN regexp_full_match("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?$') THEN timezone('UTC', TRY_CAST(
         CASE WHEN regexp_matches("timestamp", '([+-]\d{2}:\d{2}|Z)$') THEN "timestamp" ELSE "timestamp" || '+00:00' END
       AS TIMESTAMPTZ)) END AS "timestamp"
FROM geo_feed
