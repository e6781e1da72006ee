-- Population stability index of each live feature, day by day, over the deciles of the samples.
WITH pooled AS (
    SELECT broker_time::DATE AS arrival_date, * FROM {{decoded_messages}}
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM {{usable_samples}}),
ticks AS (
    SELECT arrival_date, feature,
           if(isfinite(amount), floor(greatest(least(amount * 100 + 0.5, 1e5), -1e5)), NULL) AS tick
    FROM pooled
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (
        temperature, humidity, temp_change_rate, humidity_change_rate, avg_temp_last_5min))),
ranked AS (
    SELECT feature, tick, count(*) OVER (PARTITION BY feature) AS total,
           10 * (rank() OVER (PARTITION BY feature ORDER BY tick) - 1) // total AS decile
    FROM ticks WHERE arrival_date IS NULL),
bins AS (
    SELECT feature, greatest(count(*) / total, 0.0001) AS learned,
           coalesce(lag(max(tick)) OVER in_order, '-inf') AS above,
           if(lead(decile) OVER in_order IS NULL, 'inf', max(tick)) AS up_to
    FROM ranked GROUP BY feature, decile, total
    WINDOW in_order AS (PARTITION BY feature ORDER BY decile)),
shares AS (
    SELECT arrival_date, feature, above, learned, count(*) AS reading_count, count(tick) AS sent,
           greatest(avg((tick > above AND tick <= up_to)::INT), 0.0001) AS share
    FROM ticks LEFT JOIN bins USING (feature)
    WHERE arrival_date IS NOT NULL
    GROUP BY ALL)
SELECT arrival_date, feature, reading_count, 1 - sent / reading_count AS missing_share,
       sum((share - learned) * ln(share / learned)) FILTER (sent > 0) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'major' WHEN stability_index >= 0.1 THEN 'moderate'
            WHEN stability_index >= 0 THEN 'none' END AS drift
FROM shares
GROUP BY arrival_date, feature, reading_count, sent
