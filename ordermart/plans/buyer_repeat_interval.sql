-- Per purchase month: orders that repeat a buyer and the days since that buyer's previous order.
WITH o AS (
  SELECT c.customer_unique_id AS buyer, o.order_id, o.order_purchase_timestamp
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
g AS (
  SELECT order_purchase_timestamp,
         lag(order_purchase_timestamp) OVER (PARTITION BY buyer ORDER BY order_purchase_timestamp, order_id) AS prev
  FROM o
),
d AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
         CAST(date_diff('day', CAST(prev AS DATE), CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS gap
  FROM g WHERE prev IS NOT NULL
)
SELECT purchase_month, COUNT(*) AS repeat_orders,
       CAST(CAST(sign(CAST(SUM(gap) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(gap) * 100 AS HUGEINT)) * 100 + CAST(COUNT(gap) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(gap) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_gap_days,
       MAX(gap) AS max_gap_days
FROM d GROUP BY 1
