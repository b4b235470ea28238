-- The item lines, every row unchanged.
SELECT * FROM order_items
