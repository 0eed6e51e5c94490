-- DuckDB statement over the table user_feed: the cleaned user feed (times as UTC).
SELECT ind, concat_ws(' ', first_name, last_name) AS user_name,
       TRY_CAST(age AS INTEGER) AS age,
       CASE WHEN regexp_full_match(date_joined, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?$') THEN timezone('UTC', TRY_CAST(
         CASE WHEN regexp_matches(date_joined, '([+-]\d{2}:\d{2}|Z)$') THEN date_joined ELSE date_joined || '+00:00' END
       AS TIMESTAMPTZ)) END AS date_joined
FROM user_feed
