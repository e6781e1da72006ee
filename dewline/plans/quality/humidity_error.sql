-- Errors of the predicted humidity per sensor, beside the fleet's RMSE.
WITH misses AS (
    SELECT sensor_id, humidity_prediction - humidity AS miss
    FROM {{finite_documents}}
    WHERE miss IS NOT NULL)
SELECT sensor_id, count(*) AS pair_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss) AS bias, (SELECT sqrt(avg(miss * miss)) FROM misses) AS fleet_rmse
FROM misses
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
