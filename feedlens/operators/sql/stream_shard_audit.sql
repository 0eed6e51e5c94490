-- Records, distinct sequence numbers, redelivered copies, records not keyed by a post key and arrival span per stream shard.
SELECT stream_name, shard_id, count(*) AS records, count(DISTINCT sequence_number) AS distinct_sequences,
       count(*) - count(DISTINCT sequence_number) AS redelivered,
       count(*) FILTER (WHERE NOT regexp_full_match(partition_key, '[0-9]+')) AS unkeyed_records,
       timezone('UTC', min(approximate_arrival_timestamp)) AS first_arrival,
       timezone('UTC', max(approximate_arrival_timestamp)) AS last_arrival
FROM stream_records GROUP BY 1, 2
