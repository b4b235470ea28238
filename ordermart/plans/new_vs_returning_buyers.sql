-- Per purchase month: buyers, first-time buyers and returning buyers.
WITH bo AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id AS buyer
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
),
a AS (SELECT DISTINCT buyer, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month FROM bo),
f AS (SELECT buyer, MIN(purchase_month) AS first_month FROM a GROUP BY buyer)
SELECT a.purchase_month, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE a.purchase_month = f.first_month) AS new_buyers,
       COUNT(*) - COUNT(*) FILTER (WHERE a.purchase_month = f.first_month) AS returning_buyers
FROM a JOIN f ON f.buyer = a.buyer
GROUP BY 1
