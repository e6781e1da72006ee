-- For each document and model, the deployed prediction and what it should have been.
WITH documents AS (
    SELECT *, abs(temperature - avg(temperature) OVER ())
              > 2 * nullif(stddev_samp(temperature) OVER (), 0) AS outlier
    FROM {{finite_documents}})
SELECT row_id, sensor_id, 'status' AS model_name, status_prediction AS score,
       if(status_flag IN (0, 1), status_flag, NULL) AS truth
FROM documents
UNION ALL
SELECT row_id, sensor_id, 'anomaly', anomaly_prediction,
       (temperature > 80 OR coalesce(outlier, false))::INT
FROM documents
UNION ALL
SELECT row_id, sensor_id, 'humidity', humidity_prediction, humidity FROM documents
