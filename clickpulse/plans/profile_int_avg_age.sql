-- Integer mean age (toward zero) of all profile rows.
WITH j AS (SELECT line_no, line FROM profile_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
                                                  AND json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT')),
p AS (
  SELECT line_no,
         CAST(json_extract(line, '$.user_id') AS BIGINT) AS user_id,
         CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
         CASE WHEN json_type(line, '$.city_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.city_id') AS BIGINT) END AS city_id,
         CASE WHEN json_type(line, '$.tags') = 'VARCHAR' THEN [json_extract_string(line, '$.tags')]
              WHEN json_type(line, '$.tags') = 'ARRAY'
                   AND len(list_filter(json_extract(line, '$.tags[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
              THEN CAST(json_extract_string(line, '$.tags[*]') AS VARCHAR[]) END AS tags
  FROM j)
SELECT CAST(CASE WHEN count(age) = 0 THEN NULL
                 WHEN sum(age) >= 0 THEN sum(age) // count(age)
                 ELSE -((-sum(age)) // count(age)) END AS BIGINT) AS avg_age FROM p
