-- Top ten categories by item revenue over the item fact.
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
lines AS (
  SELECT foi.order_id, foi.item_price AS price, c.category
  FROM foi JOIN cat c ON c.product_id = foi.product_id
  WHERE c.category IS NOT NULL
),

agg AS (
  SELECT category, SUM(price) AS rev, COUNT(DISTINCT order_id) AS n
  FROM lines GROUP BY category
)
SELECT category,
       CAST(rev AS DECIMAL(22,2)) AS revenue_items,
       n AS orders_in_category,
       CAST(CAST(CAST(sign(CAST(CAST((rev) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST((rev) * 100 AS HUGEINT) AS HUGEINT)) * 100 + CAST(n * 100 AS HUGEINT)) // NULLIF(2 * CAST(n * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS DECIMAL(22,2)) AS avg_ticket_per_order_in_category
FROM agg
ORDER BY rev DESC NULLS FIRST, category ASC
LIMIT 10
