-- Orders of the order fact (items or not) and their item revenue per purchase month.
WITH fo AS (
  SELECT o.* FROM shop_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
),
it AS (SELECT order_id, COALESCE(SUM(price), 0) AS gmv FROM order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS purchase_month,
       COUNT(*) AS orders,
       CAST(SUM(COALESCE(it.gmv, 0)) AS DECIMAL(22,2)) AS gmv_items
FROM fo LEFT JOIN it ON it.order_id = fo.order_id
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
