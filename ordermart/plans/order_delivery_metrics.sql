-- Calendar days from purchase to delivery and the late flag, for every order.
WITH m AS (
  SELECT order_id,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late_flag
  FROM shop_orders
)
SELECT * FROM m
