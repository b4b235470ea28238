-- Consecutive orders of a buyer to one prefix share a period.
WITH placed AS (
  SELECT customer_unique_id AS buyer, customer_zip_code_prefix AS prefix, order_purchase_timestamp AS bought, order_id
  FROM shop_orders JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), moves AS (
  SELECT *, prefix IS DISTINCT FROM LAG(prefix) OVER (PARTITION BY buyer ORDER BY bought, order_id) AS moved FROM placed
), numbered AS (
  SELECT *, COUNT(*) FILTER (moved) OVER (PARTITION BY buyer ORDER BY bought, order_id) AS period FROM moves
), periods AS (
  SELECT buyer, period, MIN(prefix) AS prefix, MIN(bought) AS since, COUNT(*) AS orders FROM numbered GROUP BY buyer, period
)
SELECT buyer, period, prefix, since, LEAD(since) OVER next_one, LEAD(since) OVER next_one IS NULL, orders
FROM periods WINDOW next_one AS (PARTITION BY buyer ORDER BY period)
