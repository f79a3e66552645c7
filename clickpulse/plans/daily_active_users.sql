-- Distinct users, sessions and actions per UTC day of the action time.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, user_id, session_id FROM d)
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS actions
FROM t WHERE day IS NOT NULL GROUP BY day
