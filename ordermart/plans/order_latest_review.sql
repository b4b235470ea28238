-- The latest loaded review of each reviewed order.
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
)
SELECT order_id, review_id, CAST(review_score AS INTEGER) AS review_score, TRUE AS has_review FROM latest
