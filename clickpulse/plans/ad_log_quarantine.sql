-- Ad log lines that are not five space-separated digit fields.
WITH d AS (SELECT DISTINCT line_no, line FROM ad_log_lines),
c AS (SELECT line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS s FROM d),
v AS (SELECT *, regexp_full_match(s, '[0-9]+( [0-9]+){4}') AS ok, string_split(s, ' ') AS f FROM c)
SELECT line_no, line,
       CASE WHEN NOT ok THEN 'not five space-separated digit fields' ELSE 'number out of range' END AS reason
FROM v
WHERE NOT ok OR TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[3] AS BIGINT) IS NULL OR TRY_CAST(f[4] AS BIGINT) IS NULL
