SELECT i.order_id, i.order_item_id, o.customer_id, i.seller_id, i.product_id,
       CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_key,
       CAST(i.price AS DECIMAL(12, 2)) AS item_price, CAST(i.freight_value AS DECIMAL(12, 2)) AS freight_value
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN sellers s ON s.seller_id = i.seller_id
JOIN products p ON p.product_id = i.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
