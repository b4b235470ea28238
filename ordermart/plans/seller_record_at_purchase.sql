-- Every sale against the seller's earlier sales and their reviews.
WITH sold AS (
  SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         COALESCE(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), FALSE) AS late
  FROM order_items JOIN shop_orders USING (order_id)
  WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), loaded AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, order_id ASC NULLS LAST,
             review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) = 1
), counted AS (
  SELECT s.order_id, s.seller_id, COUNT(e.order_id) AS earlier,
         COUNT(*) FILTER (e.delivered < s.bought) AS delivered, COUNT(*) FILTER (e.delivered < s.bought AND e.late) AS late
  FROM sold s LEFT JOIN sold e ON e.seller_id = s.seller_id AND e.bought < s.bought
  GROUP BY s.order_id, s.seller_id
), scored AS (
  SELECT s.order_id, s.seller_id, SUM(review_score) AS total, COUNT(review_score) AS n
  FROM sold s JOIN sold e ON e.seller_id = s.seller_id AND e.bought < s.bought
  JOIN loaded r ON r.order_id = e.order_id AND r.review_answer_timestamp < s.bought
  GROUP BY s.order_id, s.seller_id
)
SELECT order_id, seller_id, earlier, delivered, late,
       CAST((20000 * total + n) // NULLIF(2 * n, 0) AS DECIMAL(20, 0)) * 0.0001
FROM counted LEFT JOIN scored USING (order_id, seller_id)
