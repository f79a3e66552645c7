-- Distinct action rows that cannot be typed, with the first failing check.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts, try_strptime(action_date, '%Y-%m-%d') AS day FROM d)
SELECT action_date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
       CASE WHEN page_id IS NULL THEN 'page_id missing'
            WHEN action_time IS NULL THEN 'action_time missing'
            WHEN ts IS NULL THEN 'action_time not yyyy-MM-dd HH:mm:ss'
            ELSE 'action_date not yyyy-MM-dd' END AS reason
FROM t WHERE page_id IS NULL OR ts IS NULL OR day IS NULL
