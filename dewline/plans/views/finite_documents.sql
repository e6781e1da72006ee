-- The index, with non-finite numbers as null.
SELECT row_id, sensor_id, event_time, status_flag, location, indexed_at,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(status_prediction), status_prediction, NULL) AS status_prediction,
       if(isfinite(anomaly_prediction), anomaly_prediction, NULL) AS anomaly_prediction,
       if(isfinite(humidity_prediction), humidity_prediction, NULL) AS humidity_prediction
FROM index_docs
