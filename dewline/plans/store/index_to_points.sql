-- The dashboards' points after the documents' values have replaced or joined them.
WITH documents AS (SELECT * REPLACE (status_flag::DOUBLE AS status_flag) FROM {{placed_documents}}),
candidates AS (
    SELECT * EXCLUDE (location), 'index' AS origin
    FROM (UNPIVOT documents
          ON temperature, humidity, status_flag, status_prediction, anomaly_prediction,
             humidity_prediction
          INTO NAME field_name VALUE value_num)
    UNION ALL BY NAME
    SELECT row_id, indexed_at, sensor_id, event_time, 'location' AS field_name,
           location AS value_str, 'index' AS origin
    FROM documents
    WHERE location IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'store' AS origin FROM {{current_points}})
SELECT sensor_id, event_time, field_name, value_num, value_str, origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time, field_name
    ORDER BY origin = 'store', indexed_at DESC, row_id DESC) = 1
