-- Order measures over the complete item, payment and review tables.
WITH it AS (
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
)
SELECT o.order_id,
       COALESCE(it.item_count, 0) AS item_count,
       CAST(COALESCE(it.gmv_items, 0) AS DECIMAL(12,2)) AS gmv_items,
       ps.payment_total,
       ps.primary_payment_type,
       l.order_id IS NOT NULL AS has_review,
       CAST(l.review_score AS INTEGER) AS review_score,
       CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late_flag
FROM shop_orders o
JOIN ps ON ps.order_id = o.order_id
LEFT JOIN it ON it.order_id = o.order_id
LEFT JOIN latest l ON l.order_id = o.order_id
