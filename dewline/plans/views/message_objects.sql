-- Each message once, with its payload as text if that is a JSON object.
-- DuckDB also reads trailing commas, NaN and Infinity, which are not JSON.
SELECT * EXCLUDE (text),
       if(try(json_type(text)) = 'OBJECT'
          AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                 '(?i),\s*[\]}]|nan|inf'), text, NULL) AS object
FROM (SELECT DISTINCT *, try(decode(payload)) AS text FROM sensor_messages)
