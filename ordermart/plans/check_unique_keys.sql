-- Key values held by two or more rows.
SELECT 'shop_orders' AS table_name, COALESCE(CAST(order_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, COALESCE(CAST(order_id AS VARCHAR), '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_payments' AS table_name, COALESCE(CAST(order_id AS VARCHAR), '') || '|' || COALESCE(CAST(payment_sequential AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, COALESCE(CAST(review_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, COALESCE(CAST(customer_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, COALESCE(CAST(seller_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, COALESCE(CAST(product_id AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'category_translation' AS table_name, COALESCE(CAST(product_category_name AS VARCHAR), '') AS key_value, COUNT(*) AS row_count FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING COUNT(*) > 1
