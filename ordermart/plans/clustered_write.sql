-- Item lines with their order's purchase month.
SELECT i.*, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
