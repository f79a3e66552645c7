-- Entry, exit, deepest and distinct pages of each session, and whether page 7 was reached.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
r AS (SELECT session_id, action_time, page_id FROM d WHERE page_id IS NOT NULL AND action_time IS NOT NULL)
SELECT session_id,
       first(page_id ORDER BY action_time, page_id) AS first_page,
       last(page_id ORDER BY action_time, page_id) AS last_page,
       max(page_id) AS max_page,
       list_sort(list(DISTINCT page_id)) AS pages,
       list_contains(list(DISTINCT page_id), 7) AS reached_7
FROM r GROUP BY session_id
