-- Each document's coordinates, or why it has none.
WITH parsed AS (
    SELECT *, regexp_extract(
               location, '^[\s\v]*([+-]?\d+(?:\.\d+)?)[\s\v]*,[\s\v]*([+-]?\d+(?:\.\d+)?)[\s\v]*$',
               ['north', 'east']) AS place,
           try_cast(place['north'] AS DOUBLE) AS north, try_cast(place['east'] AS DOUBLE) AS east
    FROM index_docs)
SELECT row_id, sensor_id,
       CASE WHEN location IS NULL OR regexp_full_match(location, '[\s\v]*') THEN 'missing'
            WHEN north IS NULL THEN 'malformed'
            WHEN abs(north) > 90 OR abs(east) > 180 THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', north, NULL) AS latitude, if(verdict = 'ok', east, NULL) AS longitude
FROM parsed
