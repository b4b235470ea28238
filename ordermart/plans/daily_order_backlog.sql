-- Every day against every order that is open on it.
WITH bounds AS (
  SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo,
         GREATEST(MAX(CAST(order_purchase_timestamp AS DATE)), MAX(CAST(order_approved_at AS DATE)),
                  MAX(CAST(order_delivered_carrier_date AS DATE)), MAX(CAST(order_delivered_customer_date AS DATE)),
                  MAX(CAST(order_estimated_delivery_date AS DATE))) AS hi
  FROM shop_orders
), days AS (
  SELECT CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), waiting AS (
  SELECT day,
         CASE WHEN CAST(order_delivered_carrier_date AS DATE) <= day THEN 'transit'
              WHEN CAST(order_approved_at AS DATE) <= day THEN 'carrier' ELSE 'approval' END AS stage,
         COALESCE(CAST(order_estimated_delivery_date AS DATE) < day, FALSE) AS overdue
  FROM days JOIN shop_orders ON CAST(order_purchase_timestamp AS DATE) <= day
  WHERE (order_delivered_customer_date IS NULL OR CAST(order_delivered_customer_date AS DATE) > day)
    AND order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'
)
SELECT day, COUNT(stage), COUNT(*) FILTER (stage = 'approval'), COUNT(*) FILTER (stage = 'carrier'),
       COUNT(*) FILTER (stage = 'transit'), COUNT(*) FILTER (overdue)
FROM days LEFT JOIN waiting USING (day)
GROUP BY day
