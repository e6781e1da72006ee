-- One point of the ROC curve for each classifier and distinct score.
SELECT model_name, row_number() OVER falling AS point_no, score AS threshold,
       sum(positives) OVER falling::BIGINT AS true_positives,
       sum(negatives) OVER falling::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER whole, 0) AS true_positive_rate,
       false_positives / nullif(sum(negatives) OVER whole, 0) AS false_positive_rate
FROM (SELECT model_name, score, count(*) FILTER (truth = 1) AS positives,
             count(*) FILTER (truth = 0) AS negatives
      FROM {{labelled_scores}}
      GROUP BY ALL)
WINDOW whole AS (PARTITION BY model_name), falling AS (whole ORDER BY score DESC)
