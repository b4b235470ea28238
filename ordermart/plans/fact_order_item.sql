-- One row per item line whose order, customer, product and seller are found.
WITH bounds AS (
  SELECT CAST(MIN(CAST(order_purchase_timestamp AS DATE)) AS DATE) AS min_date,
         CAST(MAX(GREATEST(
           COALESCE(CAST(order_purchase_timestamp AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_approved_at AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_carrier_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_customer_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_estimated_delivery_date AS DATE), DATE '1900-01-01'))) AS DATE) AS max_date
  FROM shop_orders
),
d_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_unique_id NULLS FIRST,
           customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS customer_key,
         customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM customers
),
d_seller AS (
  SELECT row_number() OVER (ORDER BY seller_id NULLS FIRST, seller_zip_code_prefix NULLS FIRST,
           seller_city NULLS FIRST, seller_state NULLS FIRST) AS seller_key,
         seller_id, seller_zip_code_prefix, seller_city, seller_state
  FROM sellers
),
d_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id NULLS FIRST, p.product_category_name NULLS FIRST, p.product_name_lenght NULLS FIRST, p.product_description_lenght NULLS FIRST, p.product_photos_qty NULLS FIRST, p.product_weight_g NULLS FIRST, p.product_length_cm NULLS FIRST, p.product_height_cm NULLS FIRST, p.product_width_cm NULLS FIRST) AS product_key,
         p.product_id, p.product_category_name, t.product_category_name_english,
         p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
f_order_item AS (
  SELECT i.order_id, i.order_item_id, dc.customer_key, ds.seller_key, dp.product_key,
         CASE WHEN CAST(o.order_purchase_timestamp AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100 + day(o.order_purchase_timestamp) AS INTEGER) END AS purchase_date_key,
         CASE WHEN CAST(i.shipping_limit_date AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(i.shipping_limit_date) * 10000 + month(i.shipping_limit_date) * 100 + day(i.shipping_limit_date) AS INTEGER) END AS shipping_limit_date_key,
         o.order_status,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late_flag,
         CAST(i.price AS DECIMAL(12,2)) AS item_price,
         CAST(i.freight_value AS DECIMAL(12,2)) AS freight_value,
         1 AS qty
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN d_customer dc ON dc.customer_id = o.customer_id
  JOIN d_seller ds ON ds.seller_id = i.seller_id
  JOIN d_product dp ON dp.product_id = i.product_id
  WHERE o.order_purchase_timestamp IS NOT NULL
)
SELECT * FROM f_order_item
