-- Per-session owner, time span and counts by kind.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN click_category_id <> '-1' THEN 'click' WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS action FROM d)
SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pays,
       CAST(count(DISTINCT page_id) AS BIGINT) AS pages
FROM t GROUP BY session_id
