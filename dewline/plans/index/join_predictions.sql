-- Documents with the current output of each of the three models.
SELECT d.row_id, sensor_id, event_time, temperature, humidity, status_flag,
       s.prediction AS status_prediction, a.prediction AS anomaly_prediction,
       h.prediction AS humidity_prediction, location
FROM index_docs d
JOIN {{current_outputs}} s ON s.row_id = d.row_id AND s.model_name = 'status'
JOIN {{current_outputs}} a ON a.row_id = d.row_id AND a.model_name = 'anomaly'
JOIN {{current_outputs}} h ON h.row_id = d.row_id AND h.model_name = 'humidity'
