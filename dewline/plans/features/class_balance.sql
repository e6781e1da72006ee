-- Size and share of both classes of both labels among the usable samples.
WITH usable AS (
    SELECT status_flag,
           if(temperature > 80 OR abs(temperature - avg(temperature) OVER ())
              > 2 * nullif(stddev_samp(temperature) OVER (), 0), 1, 0) AS is_temp_anomaly
    FROM {{usable_samples}}),
labels AS (UNPIVOT usable ON status_flag, is_temp_anomaly INTO NAME label_name VALUE label_value),
classes (label_name, label_value) AS (
    VALUES ('status_flag', 0), ('status_flag', 1), ('is_temp_anomaly', 0), ('is_temp_anomaly', 1))
SELECT label_name, label_value, count(labels.label_value) AS sample_count,
       sample_count / nullif(sum(sample_count) OVER one_label, 0) AS sample_share,
       min(sample_count) OVER one_label > 0 AS trainable
FROM classes LEFT JOIN labels USING (label_name, label_value)
GROUP BY label_name, label_value
WINDOW one_label AS (PARTITION BY label_name)
