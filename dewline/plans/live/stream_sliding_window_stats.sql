-- Statistics of one-minute windows that start every 30 seconds.
SELECT sensor_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS reading_count, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30]))
                    AS window_start
      FROM {{placed_readings}})
GROUP BY sensor_id, window_start
