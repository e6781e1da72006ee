-- Mean score and share of positives in each tenth of the score range.
SELECT model_name, floor(least(greatest(score * 10, 0), 9)) / 10 AS band_start,
       count(*) AS document_count, avg(score) AS mean_score, avg(truth) AS positive_share
FROM {{labelled_scores}}
GROUP BY ALL
