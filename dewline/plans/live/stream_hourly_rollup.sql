-- Hourly count and mean of each field's current values.
SELECT sensor_id, field_name, date_trunc('hour', event_time) AS hour_start,
       count(*) AS value_count, avg(value_num) AS mean_value
FROM {{current_points}}
WHERE value_num IS NOT NULL
  AND field_name IN ('temperature', 'humidity', 'anomaly_prediction', 'humidity_prediction')
GROUP BY ALL
