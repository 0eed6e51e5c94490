-- Rows at positions 10, 11 and 12 of pin_source in ascending key order.
SELECT * FROM pin_source ORDER BY "index" LIMIT 3 OFFSET 10
