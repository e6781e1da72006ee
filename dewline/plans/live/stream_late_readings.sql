-- Each minute's readings, split by whether they came within ten minutes of its end.
SELECT sensor_id, window_start, count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (late) AS late_count, avg(temperature) FILTER (NOT late) AS avg_temperature,
       avg(humidity) FILTER (NOT late) AS avg_humidity
FROM (SELECT *, date_trunc('minute', event_time) AS window_start,
             received_at > window_start + INTERVAL 11 MINUTE AS late
      FROM {{placed_readings}})
GROUP BY ALL
