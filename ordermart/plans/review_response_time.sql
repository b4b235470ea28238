-- Per review month: answered reviews, mean and longest answer time in hours.
WITH loaded AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             order_id ASC NULLS LAST, review_score ASC NULLS LAST,
             review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) = 1
),
d AS (
  SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS review_month,
         CAST(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS HUGEINT) AS us
  FROM loaded WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT review_month, COUNT(*) AS reviews,
       CAST(CAST(sign(CAST(SUM(us) AS HUGEINT)) * ((2 * abs(CAST(SUM(us) AS HUGEINT)) * 100 + CAST(COUNT(*) * 3600000000 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) * 3600000000 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_answer_hours,
       CAST(CAST(sign(CAST(MAX(us) AS HUGEINT)) * ((2 * abs(CAST(MAX(us) AS HUGEINT)) * 100 + CAST(3600000000 AS HUGEINT)) // NULLIF(2 * CAST(3600000000 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS max_answer_hours
FROM d GROUP BY review_month
