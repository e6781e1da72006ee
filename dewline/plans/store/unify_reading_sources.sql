-- The readings of the gateway, the index and the store, one below the other.
WITH stacked AS (
    SELECT 'gateway' AS origin, reading_id::VARCHAR AS origin_id, * FROM {{finite_readings}}
    UNION ALL BY NAME
    SELECT 'index' AS origin, row_id AS origin_id, * FROM {{finite_documents}}
    UNION ALL BY NAME
    SELECT 'points' AS origin, max(ingest_seq)::VARCHAR AS origin_id, sensor_id, event_time,
           max(number) FILTER (field_name = 'temperature') AS temperature,
           max(number) FILTER (field_name = 'humidity') AS humidity,
           max(number) FILTER (field_name = 'anomaly_prediction') AS anomaly_prediction,
           max(value_str) FILTER (field_name = 'location') AS location,
           max(number) FILTER (field_name = 'latitude') AS latitude,
           max(number) FILTER (field_name = 'longitude') AS longitude
    FROM (SELECT *, if(isfinite(value_num), value_num, NULL) AS number FROM {{compact_points}})
    WHERE measurement = 'sensor_data'
    GROUP BY sensor_id, event_time)
SELECT origin, origin_id, sensor_id, event_time, temperature, humidity, anomaly_prediction,
       location, latitude, longitude
FROM stacked
