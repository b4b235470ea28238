-- Per review score: reviews, share with a comment, and mean trimmed comment length.
WITH loaded AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             order_id ASC NULLS LAST, review_score ASC NULLS LAST,
             review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) = 1
),
t AS (
  SELECT review_score,
         regexp_replace(review_comment_message, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS c
  FROM loaded
)
SELECT review_score, COUNT(*) AS reviews,
       CAST(CAST(sign(CAST(COUNT(*) FILTER (WHERE c IS NOT NULL AND length(c) > 0) AS HUGEINT)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE c IS NOT NULL AND length(c) > 0) AS HUGEINT)) * 10000 + CAST(COUNT(*) AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS with_comment_rate,
       CAST(CAST(sign(CAST(SUM(length(c)) FILTER (WHERE c IS NOT NULL AND length(c) > 0) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(length(c)) FILTER (WHERE c IS NOT NULL AND length(c) > 0) * 100 AS HUGEINT)) * 100 + CAST(COUNT(*) FILTER (WHERE c IS NOT NULL AND length(c) > 0) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) FILTER (WHERE c IS NOT NULL AND length(c) > 0) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_comment_chars
FROM t GROUP BY review_score
