-- First purchase date and last date over the five order timestamps.
WITH bounds AS (
  SELECT CAST(MIN(CAST(order_purchase_timestamp AS DATE)) AS DATE) AS min_date,
         CAST(MAX(GREATEST(
           COALESCE(CAST(order_purchase_timestamp AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_approved_at AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_carrier_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_customer_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_estimated_delivery_date AS DATE), DATE '1900-01-01'))) AS DATE) AS max_date
  FROM shop_orders
)
SELECT min_date, max_date FROM bounds
