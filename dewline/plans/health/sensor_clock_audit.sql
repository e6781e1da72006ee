-- Each sensor's delays from its own time stamp to the gateway.
SELECT sensor_id, count(*) AS reading_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 600000) AS late_count, min(delay) AS min_delay_ms,
       avg(delay) AS avg_delay_ms, max(delay) AS max_delay_ms,
       early_count > reading_count / 2 AS fast_clock
FROM (SELECT sensor_id, epoch_ms(date_trunc('millisecond', received_at))
                        - epoch_ms(date_trunc('millisecond', event_time)) AS delay
      FROM {{placed_readings}})
GROUP BY sensor_id
