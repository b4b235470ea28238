-- Item count, price total and freight total per order with item lines.
WITH it AS (
  SELECT order_id, CAST(COUNT(*) AS INTEGER) AS item_count,
         CAST(COALESCE(SUM(price), 0) AS DECIMAL(12,2)) AS gmv_items,
         CAST(COALESCE(SUM(freight_value), 0) AS DECIMAL(12,2)) AS freight_total
  FROM order_items GROUP BY order_id
)
SELECT * FROM it
