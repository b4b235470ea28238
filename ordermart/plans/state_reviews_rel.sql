-- Per customer state: orders, share with a review, and mean latest review score.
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
j AS (
  SELECT c.customer_state AS customer_uf, l.review_id, l.review_score
  FROM shop_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN latest l ON l.order_id = o.order_id
  WHERE c.customer_state IS NOT NULL
)

SELECT customer_uf, COUNT(*) AS orders,
       CAST(CAST(sign(CAST(COUNT(review_id) AS HUGEINT)) * ((2 * abs(CAST(COUNT(review_id) AS HUGEINT)) * 10000 + CAST(COUNT(*) AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS review_rate,
       CAST(CAST(sign(CAST(SUM(review_score) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(review_score) * 100 AS HUGEINT)) * 10000 + CAST(COUNT(review_score) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(review_score) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS avg_review_score_among_reviewed
FROM j
GROUP BY customer_uf
ORDER BY avg_review_score_among_reviewed DESC NULLS LAST, customer_uf ASC
