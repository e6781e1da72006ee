-- Confusion counts and accuracy of both classifiers.
SELECT model_name, count(*) FILTER (score > 0.5 AND truth = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND truth = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND truth = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND truth = 1) AS false_negatives,
       (true_positives + true_negatives) / nullif(count(score), 0) AS accuracy
FROM (VALUES ('status'), ('anomaly')) models (model_name)
LEFT JOIN {{labelled_scores}} USING (model_name)
GROUP BY model_name
