-- The typed actions, as saved by the checkpoint.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM d)
SELECT CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS action_date, user_id, session_id, page_id, ts AS action_time,
       NULLIF(search_keyword, 'null') AS search_keyword,
       NULLIF(click_category_id, '-1') AS click_category_id,
       NULLIF(click_product_id, '-1') AS click_product_id,
       CASE WHEN order_category_ids = 'null' THEN NULL WHEN regexp_matches(order_category_ids, '^,+$') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END AS order_category_ids,
       CASE WHEN order_product_ids = 'null' THEN NULL WHEN regexp_matches(order_product_ids, '^,+$') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(order_product_ids, ',+$', ''), ',') END AS order_product_ids,
       CASE WHEN pay_category_ids = 'null' THEN NULL WHEN regexp_matches(pay_category_ids, '^,+$') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END AS pay_category_ids,
       CASE WHEN pay_product_ids = 'null' THEN NULL WHEN regexp_matches(pay_product_ids, '^,+$') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(pay_product_ids, ',+$', ''), ',') END AS pay_product_ids,
       city_id
FROM t WHERE page_id IS NOT NULL AND ts IS NOT NULL AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL
