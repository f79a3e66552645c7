-- For each page, its most frequent next page and that share of its exits.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
r AS (SELECT session_id, action_time, page_id FROM d WHERE page_id IS NOT NULL AND action_time IS NOT NULL),
p AS (SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM r),
c AS (SELECT from_page, to_page, count(*) AS transitions FROM p WHERE to_page IS NOT NULL GROUP BY 1, 2),
r2 AS (SELECT *, row_number() OVER (PARTITION BY from_page ORDER BY transitions DESC, to_page) AS rk,
              sum(transitions) OVER (PARTITION BY from_page) AS total FROM c)
SELECT from_page, to_page, CAST(transitions AS BIGINT) AS transitions, CAST(transitions AS DOUBLE) / total AS share
FROM r2 WHERE rk = 1
