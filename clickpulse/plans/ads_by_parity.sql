-- Ad rows with the partition their ad id parity selects.
WITH d AS (SELECT DISTINCT line_no, line FROM ad_log_lines),
c AS (SELECT line_no, regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS s FROM d),
v AS (SELECT line_no, string_split(s, ' ') AS f FROM c WHERE regexp_full_match(s, '[0-9]+( [0-9]+){4}')),
a AS (SELECT line_no, epoch_ms(CAST(f[1] AS BIGINT)) AS event_ts, f[2] AS ad_id, CAST(f[3] AS BIGINT) AS user_id,
             CAST(f[4] AS BIGINT) AS city_id, f[5] AS province FROM v)
SELECT line_no, CAST(ad_id AS BIGINT) AS ad_id, CAST(CAST(ad_id AS BIGINT) % 2 AS INTEGER) AS part_no FROM a
