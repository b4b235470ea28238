-- Orders, mean and total paid per payment label over every order of the order fact.
WITH fo AS (
  SELECT o.* FROM shop_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
),
pp AS (
  SELECT order_id, SUM(payment_value) AS paid, COUNT(DISTINCT payment_type) AS types, MIN(payment_type) AS lo
  FROM order_payments GROUP BY order_id
),
po AS (
  SELECT CASE WHEN pp.order_id IS NULL THEN 'not_defined'
              WHEN pp.types = 1 THEN pp.lo
              WHEN pp.types > 1 THEN 'mixed'
              ELSE 'not_defined' END AS payment_type,
         COALESCE(pp.paid, 0) AS paid
  FROM fo LEFT JOIN pp ON pp.order_id = fo.order_id
)

SELECT payment_type, COUNT(*) AS orders,
       CAST(CAST(sign(CAST(CAST((SUM(paid)) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST((SUM(paid)) * 100 AS HUGEINT) AS HUGEINT)) * 100 + CAST(COUNT(paid) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(paid) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_paid_per_order,
       CAST(SUM(paid) AS DECIMAL(22,2)) AS total_paid
FROM po
GROUP BY payment_type
ORDER BY orders DESC, total_paid DESC NULLS FIRST, payment_type ASC
