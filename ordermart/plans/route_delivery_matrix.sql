-- Delivery time, late rate and freight per seller-state to customer-state route.
WITH m AS (
  SELECT order_id,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late_flag
  FROM shop_orders
),
p AS (SELECT order_id, seller_id, SUM(freight_value) AS freight FROM order_items GROUP BY order_id, seller_id),
j AS (
  SELECT s.seller_state, c.customer_state, m.delivery_days, m.late_flag, p.freight
  FROM p
  JOIN sellers s ON s.seller_id = p.seller_id
  JOIN shop_orders o ON o.order_id = p.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN m ON m.order_id = p.order_id
  WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
)
SELECT seller_state, customer_state, COUNT(*) AS pairs,
       CAST(CAST(sign(CAST(SUM(delivery_days) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(delivery_days) * 100 AS HUGEINT)) * 100 + CAST(COUNT(delivery_days) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(delivery_days) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_delivery_days,
       CAST(CAST(sign(CAST(COUNT(*) FILTER (WHERE late_flag) AS HUGEINT)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE late_flag) AS HUGEINT)) * 10000 + CAST(COUNT(late_flag) AS HUGEINT)) // NULLIF(2 * CAST(COUNT(late_flag) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS late_rate,
       CAST(SUM(freight) AS DECIMAL(22,2)) AS freight
FROM j GROUP BY 1, 2
