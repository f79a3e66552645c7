-- Distinct sessions per log day.
SELECT action_date, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM visit_actions GROUP BY action_date
