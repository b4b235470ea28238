-- Per seller: orders, items, revenue, freight, late rate and mean latest review score.
WITH loaded AS (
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
m AS (
  SELECT order_id,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late_flag
  FROM shop_orders
),
it AS (
  SELECT seller_id, COUNT(*) AS items, SUM(price) AS gmv, SUM(freight_value) AS freight
  FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
),
so AS (
  SELECT DISTINCT i.seller_id, i.order_id FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL
),
oa AS (
  SELECT so.seller_id, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE m.late_flag) AS nl, COUNT(m.late_flag) AS nf,
         SUM(l.review_score) AS ss, COUNT(l.review_score) AS ns
  FROM so JOIN m ON m.order_id = so.order_id
  LEFT JOIN latest l ON l.order_id = so.order_id
  GROUP BY so.seller_id
)
SELECT s.seller_id,
       COALESCE(oa.orders, 0) AS orders,
       COALESCE(it.items, 0) AS items,
       CAST(COALESCE(it.gmv, 0) AS DECIMAL(22,2)) AS gmv,
       CAST(COALESCE(it.freight, 0) AS DECIMAL(22,2)) AS freight,
       CAST(CAST(sign(CAST(oa.nl AS HUGEINT)) * ((2 * abs(CAST(oa.nl AS HUGEINT)) * 10000 + CAST(oa.nf AS HUGEINT)) // NULLIF(2 * CAST(oa.nf AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS late_rate,
       CAST(CAST(sign(CAST(oa.ss * 100 AS HUGEINT)) * ((2 * abs(CAST(oa.ss * 100 AS HUGEINT)) * 10000 + CAST(oa.ns * 100 AS HUGEINT)) // NULLIF(2 * CAST(oa.ns * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS avg_review_score
FROM sellers s
LEFT JOIN it ON it.seller_id = s.seller_id
LEFT JOIN oa ON oa.seller_id = s.seller_id
