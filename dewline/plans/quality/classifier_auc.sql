-- Area under the ROC curve from the positives' mean ranks, per sensor and for the fleet.
WITH ranked AS (
    SELECT *, (rank() OVER in_sensor + count(*) OVER in_sensor) / 2 AS sensor_rank,
           (rank() OVER in_fleet + count(*) OVER in_fleet) / 2 AS fleet_rank
    FROM {{labelled_scores}}
    WINDOW in_sensor AS (PARTITION BY model_name, sensor_id ORDER BY score),
           in_fleet AS (PARTITION BY model_name ORDER BY score)),
fleet AS (
    SELECT model_name, (avg(fleet_rank) FILTER (truth = 1) - (sum(truth) + 1) / 2)
                       / nullif(count(*) FILTER (truth = 0), 0) AS fleet_auc
    FROM ranked
    GROUP BY model_name)
SELECT model_name, sensor_id, count(*) FILTER (truth = 1) AS positives,
       count(*) FILTER (truth = 0) AS negatives,
       (avg(sensor_rank) FILTER (truth = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc,
       fleet_auc
FROM ranked JOIN fleet USING (model_name)
WHERE sensor_id IS NOT NULL
GROUP BY model_name, sensor_id, fleet_auc
