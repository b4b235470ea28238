-- Top twenty routes by item revenue, over the item fact.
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
j AS (
  SELECT s.seller_state AS seller_uf, c.customer_state AS customer_uf, foi.order_id, foi.item_price AS price
  FROM foi
  JOIN customers c ON c.customer_id = foi.customer_id
  JOIN sellers s ON s.seller_id = foi.seller_id
  WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
)

SELECT seller_uf, customer_uf,
       CAST(SUM(price) AS DECIMAL(22,2)) AS revenue_items,
       COUNT(DISTINCT order_id) AS orders
FROM j
GROUP BY seller_uf, customer_uf
ORDER BY revenue_items DESC NULLS FIRST, orders DESC, seller_uf ASC, customer_uf ASC
LIMIT 20
