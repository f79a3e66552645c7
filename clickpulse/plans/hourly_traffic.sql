-- Access lines per two-digit hour, strictly parsed.
WITH d AS (SELECT DISTINCT line_no, value FROM access_lines),
v AS (SELECT value FROM d WHERE regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          AND try_strptime(value, '%d/%m/%Y:%H:%M:%S') IS NOT NULL)
SELECT substr(value, 12, 2) AS hour, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY 1
