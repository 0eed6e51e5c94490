-- Occurrences of each tag per category.
SELECT category, tag, count(*) AS tag_count FROM (
  SELECT category, regexp_replace(unnest(string_split(tag_list, ',')), '^\s+|\s+$', '', 'g') AS tag
  FROM clean_pin WHERE tag_list IS NOT NULL)
WHERE tag <> ''
GROUP BY 1, 2
