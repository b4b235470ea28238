-- Top twenty seller-state to customer-state routes by item revenue.
WITH j AS (
  SELECT s.seller_state AS seller_uf, c.customer_state AS customer_uf, i.order_id, i.price
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN sellers s ON s.seller_id = i.seller_id
  WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
)

SELECT seller_uf, customer_uf,
       CAST(SUM(price) AS DECIMAL(22,2)) AS revenue_items,
       COUNT(DISTINCT order_id) AS orders
FROM j
GROUP BY seller_uf, customer_uf
ORDER BY revenue_items DESC NULLS FIRST, orders DESC, seller_uf ASC, customer_uf ASC
LIMIT 20
