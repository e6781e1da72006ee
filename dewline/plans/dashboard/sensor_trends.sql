-- Each sensor's 96 quarter hours of the last day, an empty one repeating the previous mean.
WITH means AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           avg(temperature) AS t, avg(humidity) AS h, avg(anomaly_prediction) AS a
    FROM {{point_readings}}
    WHERE event_time >= '2024-01-30' AND event_time < '2024-01-31'
    GROUP BY ALL),
windows AS (
    SELECT sensor_id,
           unnest(range(TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-31', INTERVAL 15 MINUTE))
               AS window_start
    FROM (SELECT DISTINCT sensor_id FROM means))
SELECT sensor_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       last_value(t IGNORE NULLS) OVER so_far AS temperature,
       last_value(h IGNORE NULLS) OVER so_far AS humidity,
       last_value(a IGNORE NULLS) OVER so_far AS anomaly_score
FROM windows LEFT JOIN means USING (sensor_id, window_start)
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY window_start)
