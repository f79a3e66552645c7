-- Per category, distinct sessions that clicked, ordered and paid for it.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT *, CASE WHEN click_category_id <> '-1' THEN 'click' WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS action FROM d),
m AS (
  SELECT session_id, action, unnest(CASE action WHEN 'click' THEN [click_category_id]
                                               WHEN 'order' THEN CASE WHEN regexp_matches(order_category_ids, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END
                                               ELSE CASE WHEN regexp_matches(pay_category_ids, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END END) AS category_id
  FROM k WHERE action IS NOT NULL)
SELECT category_id,
       CAST(count(DISTINCT session_id) FILTER (WHERE action = 'click') AS BIGINT) AS click_sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE action = 'order') AS BIGINT) AS order_sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_sessions
FROM m GROUP BY category_id
