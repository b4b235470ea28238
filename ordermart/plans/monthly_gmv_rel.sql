-- Orders with item lines and their item revenue per purchase month.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.price) AS DECIMAL(22,2)) AS gmv_items
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
