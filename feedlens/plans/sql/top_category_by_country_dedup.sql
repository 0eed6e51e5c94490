-- Most-posted category per country after removing exact repeated rows from each cleaned feed.
WITH p AS (SELECT DISTINCT * FROM clean_pin), g AS (SELECT DISTINCT * FROM clean_geo),
counts AS (
  SELECT g.country, p.category, count(*) AS category_count
  FROM p JOIN g ON p.ind = g.ind
  GROUP BY g.country, p.category)
SELECT country, category, category_count FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r FROM counts)
WHERE r = 1
