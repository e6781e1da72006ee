-- Correlation of each factor's hourly means with those of the anomaly score.
WITH documents AS (
    SELECT *, coalesce(temperature - lag(temperature) OVER in_order, 0) AS temp_change_rate,
           coalesce(humidity - lag(humidity) OVER in_order, 0) AS humidity_change_rate
    FROM {{placed_documents}}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, row_id)),
hours AS (
    SELECT avg(temperature) AS temperature, avg(humidity) AS humidity,
           avg(temp_change_rate) AS temp_change_rate,
           avg(humidity_change_rate) AS humidity_change_rate, avg(anomaly_prediction) AS y
    FROM documents
    GROUP BY sensor_id, date_trunc('hour', event_time)
    HAVING y IS NOT NULL),
factors (factor) AS (
    VALUES ('temperature'), ('humidity'), ('temp_change_rate'), ('humidity_change_rate'))
SELECT factor, count(x) AS pair_count,
       if(stddev_pop(x) > 1e-12 * greatest(1, abs(avg(x)))
          AND stddev_pop(y) > 1e-12 * greatest(1, abs(avg(y))), corr(x, y), NULL) AS correlation
FROM factors
LEFT JOIN (UNPIVOT hours ON COLUMNS(* EXCLUDE (y)) INTO NAME factor VALUE x) USING (factor)
GROUP BY factor
