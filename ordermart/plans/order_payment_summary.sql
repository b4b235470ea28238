-- Total paid and one payment label for every order.
WITH pp AS (
  SELECT order_id, SUM(payment_value) AS paid, COUNT(DISTINCT payment_type) AS types, MIN(payment_type) AS lo
  FROM order_payments GROUP BY order_id
),
ps AS (
  SELECT o.order_id,
         CAST(COALESCE(pp.paid, 0) AS DECIMAL(12,2)) AS payment_total,
         CASE WHEN pp.order_id IS NULL THEN 'not_defined'
              WHEN pp.types = 1 THEN pp.lo
              WHEN pp.types > 1 THEN 'mixed'
              ELSE 'not_defined' END AS primary_payment_type
  FROM shop_orders o LEFT JOIN pp ON pp.order_id = o.order_id
)
SELECT * FROM ps
