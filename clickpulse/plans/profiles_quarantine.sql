-- Profile lines that are not one JSON object with an integer user_id.
SELECT line_no, line,
       CASE WHEN NOT json_valid(line) THEN 'not valid JSON'
            WHEN json_type(line) <> 'OBJECT' THEN 'not a JSON object'
            ELSE 'user_id is not an integer' END AS reason
FROM profile_json
WHERE NOT json_valid(line) OR json_type(line) <> 'OBJECT'
   OR coalesce(json_type(line, '$.user_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
