-- Histograms of temperature and humidity with bins of ten.
SELECT metric, floor(number / 10) * 10 + 0.0 AS bin_start, count(*) AS reading_count,
       count(*) FILTER (anomaly_prediction >= 0.8) AS anomaly_count,
       count(*) / sum(count(*)) OVER (PARTITION BY metric) AS probability,
       sum(count(*)) OVER (PARTITION BY metric ORDER BY bin_start)
           / sum(count(*)) OVER (PARTITION BY metric) AS cumulative_probability
FROM (UNPIVOT {{finite_documents}} ON temperature, humidity INTO NAME metric VALUE number)
GROUP BY 1, 2
