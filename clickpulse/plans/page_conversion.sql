-- Single-step conversion along pages 1..7: transitions over visits of the source page.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
r AS (SELECT session_id, action_time, page_id FROM d WHERE page_id IS NOT NULL AND action_time IS NOT NULL),
p AS (SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM r),
t AS (SELECT from_page, to_page, count(*) AS transitions FROM p
      WHERE (from_page = 1 AND to_page = 2) OR (from_page = 2 AND to_page = 3) OR (from_page = 3 AND to_page = 4)
         OR (from_page = 4 AND to_page = 5) OR (from_page = 5 AND to_page = 6) OR (from_page = 6 AND to_page = 7)
      GROUP BY 1, 2),
v AS (SELECT page_id AS from_page, count(*) AS visits FROM r GROUP BY 1)
SELECT t.from_page, t.to_page, CAST(t.transitions AS BIGINT) AS transitions, CAST(v.visits AS BIGINT) AS visits,
       CAST(t.transitions AS DOUBLE) / v.visits AS rate
FROM t JOIN v USING (from_page)
