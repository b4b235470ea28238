-- Per seller: orders with a known outcome, late orders, and the longest run of consecutive late orders.
WITH p AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
o AS (
  SELECT p.seller_id, o.order_id, o.order_purchase_timestamp,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM p JOIN shop_orders o ON o.order_id = p.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
),
g AS (
  SELECT *, SUM(CASE WHEN late THEN 0 ELSE 1 END) OVER (
              PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM o
),
r AS (SELECT seller_id, grp, COUNT(*) FILTER (WHERE late) AS len FROM g GROUP BY 1, 2)
SELECT s.seller_id, s.orders, s.late_orders, CAST(COALESCE(m.best, 0) AS INTEGER) AS longest_late_streak
FROM (SELECT seller_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE late) AS late_orders FROM o GROUP BY 1) s
LEFT JOIN (SELECT seller_id, MAX(len) AS best FROM r GROUP BY 1) m ON m.seller_id = s.seller_id
