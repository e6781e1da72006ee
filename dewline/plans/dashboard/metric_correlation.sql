-- Correlations of each sensor's hourly means over the last week; null for a constant side.
WITH hourly AS (
    SELECT sensor_id, field_name, date_trunc('hour', event_time) AS hour_start,
           avg(value_num) AS mean
    FROM {{current_points}}
    WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'
    GROUP BY ALL),
pairs AS (
    SELECT sensor_id, x.field_name AS one, y.field_name AS other,
           if(stddev_pop(x.mean) > 1e-12 * greatest(1, abs(avg(x.mean)))
              AND stddev_pop(y.mean) > 1e-12 * greatest(1, abs(avg(y.mean))),
              corr(x.mean, y.mean), NULL) AS r
    FROM hourly x JOIN hourly y USING (sensor_id, hour_start)
    WHERE x.mean IS NOT NULL AND y.mean IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT sensor_id,
       max(r) FILTER (one = 'temperature' AND other = 'humidity') AS temperature_humidity,
       max(r) FILTER (one = 'temperature' AND other = 'anomaly_prediction') AS temperature_anomaly,
       max(r) FILTER (one = 'humidity' AND other = 'anomaly_prediction') AS humidity_anomaly,
       max(r) FILTER (one = 'humidity' AND other = 'humidity_prediction')
           AS humidity_prediction_accuracy
FROM (SELECT DISTINCT sensor_id FROM hourly) LEFT JOIN pairs USING (sensor_id)
GROUP BY sensor_id
