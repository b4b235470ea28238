-- Reviewed orders and mean latest review score by delivery outcome.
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
j AS (SELECT m.late_flag, l.review_score FROM latest l JOIN m ON m.order_id = l.order_id)

SELECT CASE WHEN late_flag THEN 'late' WHEN NOT late_flag THEN 'on_time' ELSE 'unknown' END AS delivery_status,
       COUNT(*) AS reviewed_orders,
       CAST(CAST(sign(CAST(SUM(review_score) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(review_score) * 100 AS HUGEINT)) * 10000 + CAST(COUNT(review_score) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(review_score) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS avg_review_score
FROM j
GROUP BY 1
ORDER BY 1
