-- Share of cancelled orders per purchase month and category.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
t AS (
  SELECT DISTINCT o.order_id,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
         c.category, o.order_status
  FROM shop_orders o
  JOIN order_items i ON i.order_id = o.order_id
  JOIN cat c ON c.product_id = i.product_id
  WHERE c.category IS NOT NULL
),

a AS (
  SELECT purchase_month, category, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE order_status = 'canceled') AS k
  FROM t GROUP BY purchase_month, category
)
SELECT purchase_month, category, n AS orders_in_category, k AS canceled_orders,
       CAST(CAST(sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST(k AS HUGEINT)) * 10000 + CAST(n AS HUGEINT)) // NULLIF(2 * CAST(n AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS cancel_rate
FROM a
ORDER BY purchase_month ASC NULLS LAST, cancel_rate DESC, orders_in_category DESC, category ASC
