-- Each trend request's outcome and gap-filled lines. Times are in epoch microseconds.
WITH requests AS (
    SELECT request_id, sensor_ids, coalesce(resolution, '15m') AS spelling,
           coalesce(lookback_hours, 24)::HUGEINT * 3600000000 AS span,
           epoch_us(requested_at) AS stop, stop - span AS start,
           if(regexp_full_match(spelling, '[1-9][0-9]*[smhd]'),
              try_cast(spelling[:-2] AS HUGEINT) * 1000000
                  * MAP {'s': 1, 'm': 60, 'h': 3600, 'd': 86400}[spelling[-1]],
              NULL) AS step,
           coalesce(sensor_ids IS NOT NULL AND span > 0 AND span <= 10000 * step, false) AS valid
    FROM dashboard_requests
    WHERE endpoint = 'trends'),
windows AS (
    SELECT request_id, least(aligned + step * (n + 1), stop) AS window_end
    FROM (SELECT *, start - ((start % step) + step) % step AS aligned,
                 unnest(range(((stop - 1 - aligned) // step + 1)::BIGINT)) AS n
          FROM requests
          WHERE valid)),
means AS (
    SELECT request_id, least(us - ((us % step) + step) % step + step, stop) AS window_end,
           avg(temperature) AS t, avg(humidity) AS h, avg(anomaly_prediction) AS a
    FROM requests JOIN (SELECT *, epoch_us(event_time) AS us FROM {{point_readings}})
        ON sensor_id = sensor_ids AND us >= start AND us < stop
    WHERE valid
    GROUP BY ALL),
filled AS (
    SELECT request_id, window_end, last_value(t IGNORE NULLS) OVER so_far AS t,
           last_value(h IGNORE NULLS) OVER so_far AS h, last_value(a IGNORE NULLS) OVER so_far AS a
    FROM windows LEFT JOIN means USING (request_id, window_end)
    WHERE request_id IN (SELECT request_id FROM means)
    WINDOW so_far AS (PARTITION BY request_id ORDER BY window_end)),
answers AS (
    SELECT request_id, list(make_timestamp(window_end::BIGINT) ORDER BY window_end) AS window_ends,
           list(t ORDER BY window_end) AS temperatures, list(h ORDER BY window_end) AS humidities,
           list(a ORDER BY window_end) AS anomaly_scores
    FROM filled
    GROUP BY request_id)
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN window_ends IS NULL THEN 'not_found' ELSE 'ok' END
           AS outcome,
       window_ends, temperatures, humidities, anomaly_scores
FROM requests LEFT JOIN answers USING (request_id)
