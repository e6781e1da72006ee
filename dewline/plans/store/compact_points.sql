-- The last write to each point, and how many there were.
SELECT ingest_seq, measurement, sensor_id, event_time, field_name, value_num, value_str,
       count(*) OVER point AS write_count
FROM sensor_points
WINDOW point AS (PARTITION BY measurement, sensor_id, event_time, field_name)
QUALIFY ingest_seq = max(ingest_seq) OVER point
