-- The last week's 168 hourly means of each sensor and charted field.
WITH hourly AS (
    SELECT sensor_id, field_name, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
           avg(value_num) AS mean
    FROM {{current_points}}
    WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'
      AND field_name IN ('temperature', 'humidity', 'anomaly_prediction')
    GROUP BY ALL),
windows AS (
    SELECT *, unnest(generate_series(
        TIMESTAMP '2024-01-24 01:00:00', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)) AS window_end
    FROM (SELECT DISTINCT sensor_id, field_name FROM hourly))
SELECT sensor_id, field_name, list(window_end ORDER BY window_end) AS window_ends,
       list(mean ORDER BY window_end) AS means
FROM windows LEFT JOIN hourly USING (sensor_id, field_name, window_end)
GROUP BY sensor_id, field_name
