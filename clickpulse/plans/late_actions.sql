-- Rows filed in a later day's log than the day they happened, by file day and delay.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS action_date, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day FROM d)
SELECT action_date, CAST(date_diff('day', day, action_date) AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM t WHERE day IS NOT NULL AND date_diff('day', day, action_date) > 0 GROUP BY 1, 2
