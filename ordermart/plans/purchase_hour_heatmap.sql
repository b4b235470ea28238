-- Orders and item revenue by ISO weekday and hour of purchase.
WITH it AS (SELECT order_id, SUM(price) AS gmv FROM order_items GROUP BY order_id)
SELECT CAST(isodow(o.order_purchase_timestamp) AS INTEGER) AS iso_weekday,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS hour,
       COUNT(*) AS orders,
       CAST(COALESCE(SUM(it.gmv), 0) AS DECIMAL(22,2)) AS gmv_items
FROM shop_orders o LEFT JOIN it ON it.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
