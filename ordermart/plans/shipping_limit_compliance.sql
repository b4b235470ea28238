-- Per seller: item lines checked and the share handed to the carrier after the shipping limit.
WITH a AS (
  SELECT i.seller_id, COUNT(*) AS items_checked,
         COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS items_late
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
  GROUP BY i.seller_id
)
SELECT seller_id, items_checked, items_late, CAST(CAST(sign(CAST(items_late AS HUGEINT)) * ((2 * abs(CAST(items_late AS HUGEINT)) * 10000 + CAST(items_checked AS HUGEINT)) // NULLIF(2 * CAST(items_checked AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS breach_rate FROM a
