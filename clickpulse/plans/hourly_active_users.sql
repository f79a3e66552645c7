-- Distinct users, sessions and actions per UTC hour of strictly valid action times.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT substr(action_time, 12, 2) AS hour, user_id, session_id FROM d WHERE (CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)
SELECT hour, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS actions
FROM t GROUP BY hour
