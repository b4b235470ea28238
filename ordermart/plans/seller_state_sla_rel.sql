-- Mean delivery days and late rate per seller state over distinct order-seller pairs.
WITH m AS (
  SELECT order_id,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late_flag
  FROM shop_orders
),
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items),
j AS (
  SELECT s.seller_state AS seller_uf, m.delivery_days, m.late_flag
  FROM pairs p
  JOIN sellers s ON s.seller_id = p.seller_id
  JOIN m ON m.order_id = p.order_id
  WHERE s.seller_state IS NOT NULL
),

a AS (
  SELECT seller_uf, SUM(delivery_days) AS sd, COUNT(delivery_days) AS nd,
         COUNT(*) FILTER (WHERE late_flag) AS nl, COUNT(late_flag) AS nf, COUNT(*) AS pairs
  FROM j GROUP BY seller_uf
)
SELECT seller_uf,
       CAST(CAST(sign(CAST(sd * 100 AS HUGEINT)) * ((2 * abs(CAST(sd * 100 AS HUGEINT)) * 100 + CAST(nd * 100 AS HUGEINT)) // NULLIF(2 * CAST(nd * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_delivery_days,
       CAST(CAST(sign(CAST(nl AS HUGEINT)) * ((2 * abs(CAST(nl AS HUGEINT)) * 10000 + CAST(nf AS HUGEINT)) // NULLIF(2 * CAST(nf AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS late_rate,
       pairs AS order_seller_pairs
FROM a
ORDER BY late_rate DESC NULLS LAST, avg_delivery_days DESC NULLS LAST, seller_uf ASC
