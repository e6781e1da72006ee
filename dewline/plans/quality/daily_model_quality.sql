-- The deployed models' quality on each day.
WITH daily AS (
    SELECT event_time::DATE AS event_date, count(*) AS document_count,
           avg(((status_prediction > 0.5) = (status_flag = 1))::INT) FILTER (status_flag IN (0, 1))
               AS status_accuracy,
           avg((anomaly_prediction >= 0.8)::INT) AS anomaly_rate,
           sqrt(avg((humidity - humidity_prediction) ** 2)) AS humidity_rmse
    FROM {{finite_documents}}
    WHERE event_time IS NOT NULL
    GROUP BY 1)
SELECT today.*, yesterday.humidity_rmse AS previous_humidity_rmse
FROM daily today LEFT JOIN daily yesterday ON yesterday.event_date = today.event_date - 1
