-- The point writer's current temperatures of the last week.
SELECT ingest_seq, sensor_id, event_time, value_num, value_str
FROM sensor_points
WHERE measurement = 'sensor_prediction' AND field_name = 'temperature'
  AND event_time >= '2024-01-24' AND event_time < '2024-01-31'
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY sensor_id, event_time)
