-- Offset gaps, repeated deliveries and share of the load of each partition.
WITH offsets AS (
    SELECT partition_id, msg_offset, count(*) AS deliveries, count(msg_key) = 0 AS unkeyed,
           msg_offset - 1 - lag(msg_offset, 1, msg_offset - 1)
               OVER (PARTITION BY partition_id ORDER BY msg_offset) AS gap
    FROM sensor_messages
    GROUP BY partition_id, msg_offset)
SELECT partition_id, count(*) AS message_count,
       (sum(deliveries) - count(*))::BIGINT AS redelivered_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap, count(*) FILTER (unkeyed) AS unkeyed_count,
       count(*) / sum(count(*)) OVER () AS message_share
FROM offsets
GROUP BY partition_id
