-- Distinct buyers of each first-purchase cohort by months since the cohort month.
WITH bo AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id AS buyer
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
),
a AS (SELECT DISTINCT buyer, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM bo),
f AS (SELECT buyer, MIN(m) AS cohort_month FROM a GROUP BY buyer)
SELECT f.cohort_month,
       CAST((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS buyers
FROM a JOIN f ON f.buyer = a.buyer
GROUP BY 1, 2
