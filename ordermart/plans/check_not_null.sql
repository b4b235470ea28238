-- Required columns holding NULLs.
SELECT * FROM (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, COUNT(*) FILTER (WHERE order_item_id IS NULL) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS row_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, COUNT(*) FILTER (WHERE payment_sequential IS NULL) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, COUNT(*) FILTER (WHERE review_id IS NULL) AS row_count FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS row_count FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, COUNT(*) FILTER (WHERE seller_id IS NULL) AS row_count FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS row_count FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, COUNT(*) FILTER (WHERE product_category_name IS NULL) AS row_count FROM category_translation
) WHERE row_count > 0
