-- Sessions by number of distinct action rows, longest first.
SELECT session_id, CAST(count(*) AS BIGINT) AS actions
FROM (SELECT DISTINCT * FROM visit_actions)
GROUP BY session_id ORDER BY actions DESC, session_id
