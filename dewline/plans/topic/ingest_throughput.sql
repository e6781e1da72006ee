-- Volume, busiest second and delay of the messages of each hour.
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       max(in_same_second) AS peak_per_second, count(latency) AS timed_count,
       avg(latency) AS avg_latency_ms, max(latency) AS max_latency_ms
FROM (SELECT *, epoch_ms(date_trunc('millisecond', broker_time)) - epoch_ms AS latency,
             count(*) OVER (PARTITION BY date_trunc('second', broker_time)) AS in_same_second
      FROM {{decoded_messages}})
GROUP BY 1
