-- Most-posted category per country, ties kept, over cleaned pins joined to cleaned locations.
WITH counts AS (
  SELECT g.country, p.category, count(*) AS category_count
  FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
  GROUP BY g.country, p.category)
SELECT country, category, category_count FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r FROM counts)
WHERE r = 1
