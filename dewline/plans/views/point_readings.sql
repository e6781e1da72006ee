-- The dashboards' current points as one row per reading.
SELECT sensor_id, event_time,
       max(value_num) FILTER (field_name = 'temperature') AS temperature,
       max(value_num) FILTER (field_name = 'humidity') AS humidity,
       max(value_num) FILTER (field_name = 'anomaly_prediction') AS anomaly_prediction,
       max(value_num) FILTER (field_name = 'humidity_prediction') AS humidity_prediction,
       max(value_str) FILTER (field_name = 'location') AS location,
       max(value_num) FILTER (field_name = 'status_flag' AND value_num IN (0, 1))::INT
           AS status_flag
FROM {{current_points}}
GROUP BY ALL
