WITH texts AS (
  SELECT 'category' AS field, category AS raw_text FROM clean_pin
  UNION ALL SELECT 'poster_name', poster_name FROM clean_pin
  UNION ALL SELECT 'country', country FROM clean_geo
),
counted AS (
  SELECT field, raw_text, count(*) AS row_count,
         lower(regexp_replace(trim(raw_text, chr(32) || chr(9) || chr(10) || chr(13)), '[ \t\r\n]+', ' ', 'g')) AS label
  FROM texts WHERE raw_text IS NOT NULL GROUP BY field, raw_text
)
SELECT field, raw_text,
       first_value(raw_text) OVER (PARTITION BY field, label ORDER BY row_count DESC, raw_text) AS standard_text,
       row_count
FROM counted
