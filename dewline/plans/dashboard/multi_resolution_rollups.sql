-- Count and mean of each charted field in every non-empty window of the four resolutions.
SELECT resolution, sensor_id, field_name,
       time_bucket(resolution::INTERVAL, event_time) AS window_start,
       count(*) AS value_count, avg(value_num) AS mean_value
FROM (SELECT *, unnest(['1m', '5m', '15m', '1h']) AS resolution FROM {{current_points}})
WHERE value_num IS NOT NULL AND field_name IN ('temperature', 'humidity', 'anomaly_prediction')
GROUP BY ALL
