-- The snapshot with hincrbyfloat deltas added to numeric fields (absent fields start at 0).
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM kv_changes)
      WHERE (op = 'hset' AND field IS NOT NULL AND value IS NOT NULL) OR (op = 'set' AND value IS NOT NULL) OR (op = 'hdel' AND field IS NOT NULL) OR (op = 'hincrbyfloat' AND field IS NOT NULL AND delta IS NOT NULL)),
i AS (SELECT state_key, field, sum(CAST(delta AS DECIMAL(38,12))) AS s FROM c
      WHERE op = 'hincrbyfloat' AND field IS NOT NULL GROUP BY 1, 2),
j AS (SELECT COALESCE(st.state_key, i.state_key) AS state_key, COALESCE(st.field, i.field) AS field, st.value, i.s
      FROM kv_state st FULL JOIN i ON st.state_key = i.state_key AND st.field = i.field)
SELECT state_key, field,
       CASE WHEN s IS NULL THEN value
            WHEN value IS NULL THEN CASE WHEN regexp_replace(regexp_replace(CAST(s AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') = '-0' THEN '0' ELSE regexp_replace(regexp_replace(CAST(s AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END
            WHEN regexp_matches(value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN regexp_replace(regexp_replace(CAST((CAST(value AS DECIMAL(38,12)) + s) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') = '-0' THEN '0' ELSE regexp_replace(regexp_replace(CAST((CAST(value AS DECIMAL(38,12)) + s) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END
            ELSE value END AS value
FROM j
