-- Orders, mean and total paid per resolved payment type, over orders with payment rows.
WITH po AS (
  SELECT order_id, SUM(payment_value) AS paid,
         CASE WHEN COUNT(DISTINCT payment_type) = 1 THEN MIN(payment_type) ELSE 'mixed' END AS payment_type
  FROM order_payments GROUP BY order_id
)

SELECT payment_type, COUNT(*) AS orders,
       CAST(CAST(sign(CAST(CAST((SUM(paid)) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST((SUM(paid)) * 100 AS HUGEINT) AS HUGEINT)) * 100 + CAST(COUNT(paid) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(paid) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_paid_per_order,
       CAST(SUM(paid) AS DECIMAL(22,2)) AS total_paid
FROM po
GROUP BY payment_type
ORDER BY orders DESC, total_paid DESC NULLS FIRST, payment_type ASC
