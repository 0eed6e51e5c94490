-- Each category's share of the joined rows of its country.
WITH counts AS (
  SELECT g.country, p.category, count(*) AS category_count
  FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
  GROUP BY g.country, p.category)
SELECT country, category, category_count,
       CAST(category_count AS DOUBLE) / sum(category_count) OVER (PARTITION BY country) AS share
FROM counts
