-- A verdict for each line that is neither blank nor a header, and the values of the good ones.
WITH records AS (
    SELECT file_name, line_no,
           [regexp_replace(cell, '^[\s\v"]+|[\s\v"]+$', '', 'g')
            FOR cell IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS cells
    FROM training_lines
    WHERE NOT regexp_full_match(line_text, '[\s\v]*')),
numbers AS (
    SELECT *, [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL)
               FOR cell IN cells] AS n
    FROM records
    WHERE cells[1] <> 'temperature'),
judged AS (
    SELECT *, CASE WHEN len(cells) <> 8 THEN 'cell_count'
                   WHEN list_contains(cells, '') THEN 'missing'
                   WHEN list_count(n) < 8 OR try_cast(n[3] AS INT) IS DISTINCT FROM n[3]
                     OR try_cast(n[4] AS INT) IS DISTINCT FROM n[4] THEN 'not_a_number'
                   WHEN n[8] NOT IN (0, 1) THEN 'bad_label'
                   ELSE 'ok' END AS verdict,
           if(verdict = 'ok', n, NULL) AS good
    FROM numbers)
SELECT file_name, line_no, verdict, good[1] AS temperature, good[2] AS humidity,
       good[3]::INT AS hour_of_day, good[4]::INT AS day_of_week, good[5] AS temp_change_rate,
       good[6] AS humidity_change_rate, good[7] AS avg_temp_last_5min, good[8]::INT AS status_flag
FROM judged
