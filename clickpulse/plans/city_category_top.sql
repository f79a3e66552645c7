-- The three most clicked categories in each city.
WITH d AS (SELECT DISTINCT * FROM visit_actions),
c AS (SELECT city_id, click_category_id AS category_id, count(*) AS clicks
      FROM d WHERE click_category_id <> '-1' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, category_id) AS rk FROM c)
SELECT city_id, category_id, CAST(clicks AS BIGINT) AS clicks, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
