-- The ordered page list of each session.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
r AS (SELECT session_id, action_time, page_id FROM d WHERE page_id IS NOT NULL AND action_time IS NOT NULL)
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages, CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY session_id
