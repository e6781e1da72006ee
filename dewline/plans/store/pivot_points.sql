-- One wide row for each measurement, sensor and time.
SELECT measurement, sensor_id, event_time,
       max(number) FILTER (field_name = 'temperature') AS temperature,
       max(number) FILTER (field_name = 'humidity') AS humidity,
       max(number) FILTER (field_name = 'status_flag' AND number IN (0, 1))::INT AS status_flag,
       max(number) FILTER (field_name = 'status_prediction') AS status_prediction,
       max(number) FILTER (field_name = 'anomaly_prediction') AS anomaly_prediction,
       max(number) FILTER (field_name = 'humidity_prediction') AS humidity_prediction,
       max(value_str) FILTER (field_name = 'location') AS location,
       count(*)::INT AS field_count
FROM (SELECT *, if(isfinite(value_num), value_num, NULL) AS number FROM {{compact_points}})
WHERE sensor_id IS NOT NULL
GROUP BY ALL
