-- Well-formed location rows with missing, out-of-range or (0, 0) coordinates.
SELECT ind, latitude, longitude, reason FROM (
  SELECT ind, latitude, longitude,
         CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
              WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
              WHEN latitude = 0 AND longitude = 0 THEN 'null_island' END AS reason
  FROM geo_feed WHERE _corrupt_record IS NULL)
WHERE reason IS NOT NULL
