-- Orders whose paid total differs from items plus freight.
WITH it AS (
  SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS t FROM order_items GROUP BY order_id
),
pa AS (SELECT order_id, SUM(payment_value) AS t FROM order_payments GROUP BY order_id),
j AS (
  SELECT o.order_id, CAST(COALESCE(it.t, 0) AS DECIMAL(22,2)) AS items_total,
         CAST(COALESCE(pa.t, 0) AS DECIMAL(22,2)) AS paid_total
  FROM shop_orders o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pa ON pa.order_id = o.order_id
)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(22,2)) AS difference
FROM j WHERE paid_total <> items_total
