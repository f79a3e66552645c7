-- For each of the ten hot categories, the three most clicked products.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT *, CASE WHEN click_category_id <> '-1' THEN 'click' WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS action FROM d),
m AS (
  SELECT action, unnest(CASE action WHEN 'click' THEN [click_category_id]
                                    WHEN 'order' THEN CASE WHEN regexp_matches(order_category_ids, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END
                                    ELSE CASE WHEN regexp_matches(pay_category_ids, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END END) AS category_id
  FROM k WHERE action IS NOT NULL),
top AS (
  SELECT category_id FROM (
    SELECT category_id,
           count(*) FILTER (WHERE action = 'click') AS clicks,
           count(*) FILTER (WHERE action = 'order') AS orders,
           count(*) FILTER (WHERE action = 'pay') AS pays
    FROM m GROUP BY category_id)
  ORDER BY clicks DESC, orders DESC, pays DESC, category_id LIMIT 10),
c AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS clicks
  FROM d WHERE click_category_id <> '-1' AND click_category_id IN (SELECT category_id FROM top)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id) AS rk FROM c)
SELECT category_id, product_id, CAST(clicks AS BIGINT) AS clicks, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 3
