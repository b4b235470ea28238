-- Orders and delivered orders per purchase day.
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
