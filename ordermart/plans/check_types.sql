-- Values outside their column's domain.
SELECT * FROM (
SELECT 'customers' AS table_name, 'customer_state' AS column_name, COUNT(*) FILTER (WHERE length(customer_state) > 2) AS row_count FROM customers
UNION ALL
SELECT 'sellers', 'seller_state', COUNT(*) FILTER (WHERE length(seller_state) > 2) FROM sellers
UNION ALL
SELECT 'geolocation', 'geolocation_state', COUNT(*) FILTER (WHERE length(geolocation_state) > 2) FROM geolocation
UNION ALL
SELECT 'order_reviews', 'review_score', COUNT(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM order_reviews
) WHERE row_count > 0
