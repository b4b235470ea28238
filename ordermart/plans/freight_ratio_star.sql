-- Top ten categories by freight over item price, over the item fact.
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
  SELECT foi.order_id, foi.item_price AS price, foi.freight_value, c.category
  FROM foi JOIN cat c ON c.product_id = foi.product_id
  WHERE c.category IS NOT NULL
),

agg AS (
  SELECT category, SUM(freight_value) AS fr, SUM(price) AS pr
  FROM lines GROUP BY category HAVING SUM(price) > 0
),
r AS (
  SELECT category, CAST(fr AS DECIMAL(22,2)) AS freight_total, CAST(pr AS DECIMAL(22,2)) AS items_total,
         CAST(CAST(sign(CAST(CAST((fr) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST((fr) * 100 AS HUGEINT) AS HUGEINT)) * 10000 + CAST(CAST((pr) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((pr) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS freight_to_items_ratio
  FROM agg
)
SELECT * FROM r
ORDER BY freight_to_items_ratio DESC NULLS FIRST, category ASC
LIMIT 10
