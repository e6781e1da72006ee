-- The last write to each point that the dashboards show, with non-finite numbers as null.
SELECT sensor_id, event_time, field_name, if(isfinite(value_num), value_num, NULL) AS value_num,
       value_str
FROM sensor_points
WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time, field_name ORDER BY ingest_seq DESC) = 1
