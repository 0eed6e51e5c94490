-- Post keys present in some but not all of the three raw feeds.
WITH k AS (
  SELECT "index" AS post_key, 1 AS bit FROM pin_feed WHERE "index" IS NOT NULL
  UNION ALL SELECT ind, 2 FROM geo_feed WHERE ind IS NOT NULL
  UNION ALL SELECT ind, 4 FROM user_feed WHERE ind IS NOT NULL),
s AS (SELECT post_key, bit_or(bit) AS seen FROM k GROUP BY 1)
SELECT post_key, (seen & 1) <> 0 AS in_pin, (seen & 2) <> 0 AS in_geo, (seen & 4) <> 0 AS in_user
FROM s WHERE seen <> 7
