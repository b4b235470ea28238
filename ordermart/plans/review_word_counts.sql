-- Word frequencies of review comments by low and high score band, folded for case and accents.
WITH loaded AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             order_id ASC NULLS LAST, review_score ASC NULLS LAST,
             review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) = 1
),
b AS (
  SELECT review_id, CASE WHEN review_score IN (1, 2) THEN 'low' ELSE 'high' END AS score_band,
         lower(strip_accents(review_comment_message)) AS t
  FROM loaded
  WHERE review_score IN (1, 2, 4, 5) AND review_comment_message IS NOT NULL
),
w AS (SELECT review_id, score_band, unnest(regexp_extract_all(t, '[\p{L}\p{Nd}]+')) AS word FROM b)
SELECT score_band, word, COUNT(*) AS occurrences, COUNT(DISTINCT review_id) AS reviews
FROM w GROUP BY score_band, word
