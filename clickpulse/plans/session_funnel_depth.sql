-- Per session, the longest prefix of pages 1..7 visited in order.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
r AS (SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages
      FROM d WHERE page_id IS NOT NULL AND action_time IS NOT NULL GROUP BY session_id)
SELECT session_id,
       CAST(list_reduce(list_prepend(CAST(0 AS BIGINT), pages),
                        lambda acc, p: CASE WHEN acc < 7 AND p = acc + 1 THEN acc + 1 ELSE acc END) AS INTEGER) AS depth
FROM r
