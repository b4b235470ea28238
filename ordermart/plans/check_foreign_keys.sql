-- Non-NULL child keys that name no parent row.
SELECT 'orders_customer' AS constraint_name, c.customer_id AS key, COUNT(*) AS row_count FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'items_order' AS constraint_name, c.order_id AS key, COUNT(*) AS row_count FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'items_product' AS constraint_name, c.product_id AS key, COUNT(*) AS row_count FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL
SELECT 'items_seller' AS constraint_name, c.seller_id AS key, COUNT(*) AS row_count FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY c.seller_id
UNION ALL
SELECT 'payments_order' AS constraint_name, c.order_id AS key, COUNT(*) AS row_count FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'reviews_order' AS constraint_name, c.order_id AS key, COUNT(*) AS row_count FROM order_reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
