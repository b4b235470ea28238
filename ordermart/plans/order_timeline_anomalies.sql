-- Orders whose timestamps contradict each other, one row per order and rule.
SELECT order_id, 'approved_before_purchase' AS rule FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, 'carrier_before_approval' FROM shop_orders WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, 'delivered_before_purchase' FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivered_without_carrier' FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NULL
UNION ALL
SELECT order_id, 'delivered_status_without_date' FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
