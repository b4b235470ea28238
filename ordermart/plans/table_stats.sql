-- Column statistics of the item lines.
SELECT 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count, COUNT(DISTINCT order_id) AS distinct_count, CAST(MIN(order_id) AS VARCHAR) AS min_value, CAST(MAX(order_id) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'order_item_id' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE order_item_id IS NULL) AS null_count, COUNT(DISTINCT order_item_id) AS distinct_count, CAST(MIN(order_item_id) AS VARCHAR) AS min_value, CAST(MAX(order_item_id) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'product_id' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count, COUNT(DISTINCT product_id) AS distinct_count, CAST(MIN(product_id) AS VARCHAR) AS min_value, CAST(MAX(product_id) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'seller_id' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE seller_id IS NULL) AS null_count, COUNT(DISTINCT seller_id) AS distinct_count, CAST(MIN(seller_id) AS VARCHAR) AS min_value, CAST(MAX(seller_id) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'shipping_limit_date' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE shipping_limit_date IS NULL) AS null_count, COUNT(DISTINCT shipping_limit_date) AS distinct_count, CAST(MIN(shipping_limit_date) AS VARCHAR) AS min_value, CAST(MAX(shipping_limit_date) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'price' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE price IS NULL) AS null_count, COUNT(DISTINCT price) AS distinct_count, CAST(MIN(price) AS VARCHAR) AS min_value, CAST(MAX(price) AS VARCHAR) AS max_value FROM order_items
UNION ALL
SELECT 'freight_value' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE freight_value IS NULL) AS null_count, COUNT(DISTINCT freight_value) AS distinct_count, CAST(MIN(freight_value) AS VARCHAR) AS min_value, CAST(MAX(freight_value) AS VARCHAR) AS max_value FROM order_items
