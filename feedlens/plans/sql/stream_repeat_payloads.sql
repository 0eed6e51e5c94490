-- Payloads seen two or more times per stream, with copies, distinct sequences and arrival spread.
SELECT stream_name, data, count(*) AS copies,
       count(DISTINCT (shard_id, sequence_number)) AS distinct_sequences,
       timezone('UTC', min(approximate_arrival_timestamp)) AS first_arrival,
       timezone('UTC', max(approximate_arrival_timestamp)) AS last_arrival
FROM stream_records GROUP BY stream_name, data HAVING count(*) > 1
