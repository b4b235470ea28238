-- Every order of the feed once, columns unchanged.
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id) = 1
