-- Share of cancelled orders per purchase month and category, over the item fact.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
fo AS (
  SELECT o.* FROM shop_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
),
foi AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price AS item_price, i.freight_value,
         fo.customer_id, fo.order_status, fo.order_purchase_timestamp
  FROM order_items i
  JOIN fo ON fo.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  JOIN sellers s ON s.seller_id = i.seller_id
),
t AS (
  SELECT DISTINCT foi.order_id,
         CAST(date_trunc('month', foi.order_purchase_timestamp) AS DATE) AS purchase_month,
         c.category, foi.order_status
  FROM foi JOIN cat c ON c.product_id = foi.product_id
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
