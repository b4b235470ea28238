-- Products with at least half a percent of all item lines that name a product.
WITH p AS (SELECT product_id, COUNT(*) AS n FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT COUNT(*) AS total FROM order_items WHERE product_id IS NOT NULL)
SELECT p.product_id, p.n AS items_estimate FROM p, t WHERE p.n >= 0.005 * t.total
