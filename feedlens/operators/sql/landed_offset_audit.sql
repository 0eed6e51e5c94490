-- Offset range, lines, distinct offsets, missing offsets and repeated lines per landed topic partition.
SELECT topic, "partition", min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS lines, count(DISTINCT kafka_offset) AS distinct_offsets,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       count(*) - count(DISTINCT kafka_offset) AS repeated_lines
FROM landed_lines GROUP BY 1, 2
