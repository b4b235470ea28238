-- Item lines and item revenue per seller and purchase week (Monday start).
SELECT i.seller_id, CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) AS week_start,
       COUNT(*) AS items, CAST(COALESCE(SUM(i.price), 0) AS DECIMAL(22,2)) AS gmv
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL
GROUP BY 1, 2
