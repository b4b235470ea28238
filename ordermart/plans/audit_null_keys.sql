-- NULLs in the required dimension keys of both facts.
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
labels AS (
  SELECT payment_type FROM order_payments WHERE payment_type IS NOT NULL
  UNION SELECT 'mixed' UNION SELECT 'not_defined'
),
d_payment_type AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type) AS SMALLINT) AS payment_type_key, payment_type FROM labels
),
it AS (
  SELECT order_id, CAST(COUNT(*) AS INTEGER) AS item_count,
         CAST(COALESCE(SUM(price), 0) AS DECIMAL(12,2)) AS gmv_items,
         CAST(COALESCE(SUM(freight_value), 0) AS DECIMAL(12,2)) AS freight_total
  FROM order_items GROUP BY order_id
),
pp AS (
  SELECT order_id, SUM(payment_value) AS paid, COUNT(DISTINCT payment_type) AS types, MIN(payment_type) AS lo
  FROM order_payments GROUP BY order_id
),
ps AS (
  SELECT o.order_id,
         CAST(COALESCE(pp.paid, 0) AS DECIMAL(12,2)) AS payment_total,
         CASE WHEN pp.order_id IS NULL THEN 'not_defined'
              WHEN pp.types = 1 THEN pp.lo
              WHEN pp.types > 1 THEN 'mixed'
              ELSE 'not_defined' END AS primary_payment_type
  FROM shop_orders o LEFT JOIN pp ON pp.order_id = o.order_id
),
loaded AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             order_id ASC NULLS LAST, review_score ASC NULLS LAST,
             review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) = 1
),
latest AS (
  SELECT order_id, review_id, review_score FROM loaded
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             review_id ASC NULLS LAST) = 1
),
f_order AS (
  SELECT o.order_id,
         dc.customer_key,
         CASE WHEN CAST(o.order_purchase_timestamp AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100 + day(o.order_purchase_timestamp) AS INTEGER) END AS purchase_date_key,
         CASE WHEN CAST(o.order_delivered_customer_date AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(o.order_delivered_customer_date) * 10000 + month(o.order_delivered_customer_date) * 100 + day(o.order_delivered_customer_date) AS INTEGER) END AS delivered_date_key,
         CASE WHEN CAST(o.order_estimated_delivery_date AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(o.order_estimated_delivery_date) * 10000 + month(o.order_estimated_delivery_date) * 100 + day(o.order_estimated_delivery_date) AS INTEGER) END AS estimated_delivery_date_key,
         o.order_status,
         COALESCE(it.item_count, 0) AS item_count,
         COALESCE(it.gmv_items, 0) AS gmv_items,
         COALESCE(it.freight_total, 0) AS freight_total,
         ps.payment_total,
         CAST(dp.payment_type_key AS INTEGER) AS primary_payment_type_key,
         l.order_id IS NOT NULL AS has_review,
         CAST(l.review_score AS SMALLINT) AS review_score,
         CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                        CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late_flag
  FROM shop_orders o
  JOIN d_customer dc ON dc.customer_id = o.customer_id
  JOIN ps ON ps.order_id = o.order_id
  JOIN d_payment_type dp ON dp.payment_type = ps.primary_payment_type
  LEFT JOIN it ON it.order_id = o.order_id
  LEFT JOIN latest l ON l.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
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

foi AS (
  SELECT dc.customer_key, ds.seller_key, dp.product_key,
         CASE WHEN CAST(o.order_purchase_timestamp AS DATE) BETWEEN (SELECT min_date FROM bounds) AND (SELECT max_date FROM bounds) THEN CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100 + day(o.order_purchase_timestamp) AS INTEGER) END AS purchase_date_key
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN d_customer dc ON dc.customer_id = o.customer_id
  JOIN d_seller ds ON ds.seller_id = i.seller_id
  JOIN d_product dp ON dp.product_id = i.product_id
  WHERE o.order_purchase_timestamp IS NOT NULL
)
SELECT 'f_order' AS check_name, 'customer_key' AS column_name, COUNT(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM f_order
UNION ALL SELECT 'f_order', 'purchase_date_key', COUNT(*) FILTER (WHERE purchase_date_key IS NULL) FROM f_order
UNION ALL SELECT 'f_order', 'primary_payment_type_key', COUNT(*) FILTER (WHERE primary_payment_type_key IS NULL) FROM f_order
UNION ALL SELECT 'f_order_item', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM foi
UNION ALL SELECT 'f_order_item', 'seller_key', COUNT(*) FILTER (WHERE seller_key IS NULL) FROM foi
UNION ALL SELECT 'f_order_item', 'product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM foi
UNION ALL SELECT 'f_order_item', 'purchase_date_key', COUNT(*) FILTER (WHERE purchase_date_key IS NULL) FROM foi
