-- Top ten sellers by item revenue with their share, over the item fact.
WITH fo AS (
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
lines AS (SELECT seller_id, item_price AS price FROM foi),

s AS (SELECT seller_id, SUM(price) AS g FROM lines GROUP BY seller_id),
t AS (SELECT SUM(price) AS tot FROM lines)
SELECT s.seller_id,
       CAST(s.g AS DECIMAL(22,2)) AS seller_gmv_items,
       CAST(CAST(sign(CAST(CAST((s.g) * 100 AS HUGEINT) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST((s.g) * 100 AS HUGEINT) * 100 AS HUGEINT)) * 10000 + CAST(CAST((t.tot) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((t.tot) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS seller_share_pct
FROM s CROSS JOIN t
ORDER BY s.g DESC NULLS FIRST, s.seller_id ASC NULLS LAST
LIMIT 10
