-- Top ten categories by clicks, then orders, then payments, then id.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
k AS (
  SELECT *,
         CASE WHEN click_category_id <> '-1' THEN 'click'
              WHEN order_category_ids <> 'null' THEN 'order'
              WHEN pay_category_ids <> 'null' THEN 'pay' END AS action
  FROM d),
m AS (
  SELECT action,
         unnest(CASE action
                  WHEN 'click' THEN [click_category_id]
                  WHEN 'order' THEN CASE WHEN regexp_matches(order_category_ids, '^,+$') THEN []::VARCHAR[]
                                         ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END
                  ELSE CASE WHEN regexp_matches(pay_category_ids, '^,+$') THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END
                END) AS category_id
  FROM k WHERE action IS NOT NULL)
SELECT category_id,
       CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pays
FROM m
GROUP BY category_id
ORDER BY clicks DESC, orders DESC, pays DESC, category_id
LIMIT 10
