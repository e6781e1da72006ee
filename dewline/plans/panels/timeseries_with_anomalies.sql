-- Hourly temperatures with the times of the anomalous documents.
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       count(*) FILTER (anomaly_prediction >= 0.8) AS anomaly_count,
       coalesce(list(event_time ORDER BY event_time) FILTER (anomaly_prediction >= 0.8), [])
           AS anomaly_times
FROM {{placed_documents}}
GROUP BY 1, 2
