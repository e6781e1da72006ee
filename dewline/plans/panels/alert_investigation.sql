-- The five minutes on either side of each anomalous document, and its sensor's recovery.
SELECT row_id, sensor_id, event_time, temperature,
       count(*) OVER earlier AS count_before, count(*) OVER later AS count_after,
       avg(temperature) OVER earlier AS avg_temperature_before,
       avg(temperature) OVER later AS avg_temperature_after,
       min(event_time) FILTER (anomaly_prediction < 0.8) OVER (
           by_time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS recovered_at
FROM {{placed_documents}}
WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_time),
       earlier AS (by_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       later AS (by_time RANGE BETWEEN CURRENT ROW AND INTERVAL 5 MINUTE FOLLOWING EXCLUDE GROUP)
QUALIFY anomaly_prediction >= 0.8
