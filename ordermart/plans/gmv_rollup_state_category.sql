-- Item revenue and distinct orders per customer state and category, per state, and in total.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
b AS (
  SELECT c.customer_state, cat.category, i.order_id, i.price
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN cat ON cat.product_id = i.product_id
  WHERE c.customer_state IS NOT NULL AND cat.category IS NOT NULL
)
SELECT 'state_category' AS level, customer_state, category, CAST(SUM(price) AS DECIMAL(22,2)) AS gmv_items,
       COUNT(DISTINCT order_id) AS orders
FROM b GROUP BY customer_state, category
UNION ALL
SELECT 'state', customer_state, NULL, CAST(SUM(price) AS DECIMAL(22,2)), COUNT(DISTINCT order_id)
FROM b GROUP BY customer_state
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(price) AS DECIMAL(22,2)), COUNT(DISTINCT order_id) FROM b
