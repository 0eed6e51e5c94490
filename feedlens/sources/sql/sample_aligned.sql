-- Seeded draws (seed 100, 100000 draws, offsets 0-11000) and the key at each drawn offset per source table.
WITH d AS (
  SELECT range AS draw, CAST(('0x' || substr(md5('100:' || range), 1, 8))::UBIGINT % 11001 AS BIGINT) AS "offset"
  FROM range(100000)),
p AS (SELECT "index", row_number() OVER (ORDER BY "index") - 1 AS pos FROM pin_source),
g AS (SELECT ind, row_number() OVER (ORDER BY ind) - 1 AS pos FROM geo_source),
u AS (SELECT ind, row_number() OVER (ORDER BY ind) - 1 AS pos FROM user_source)
SELECT d.draw, d."offset", p."index", g.ind AS geo_ind, u.ind AS user_ind
FROM d LEFT JOIN p ON p.pos = d."offset" LEFT JOIN g ON g.pos = d."offset" LEFT JOIN u ON u.pos = d."offset"
