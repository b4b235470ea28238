-- Item revenue per category and purchase month, the previous month's revenue and a three-month moving average.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
m AS (
  SELECT c.category, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
         CAST(COALESCE(SUM(i.price), 0) AS DECIMAL(22,2)) AS gmv_items
  FROM order_items i
  JOIN cat c ON c.product_id = i.product_id
  JOIN shop_orders o ON o.order_id = i.order_id
  WHERE c.category IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
),
w AS (
  SELECT *, year(purchase_month) * 12 + month(purchase_month) AS mi FROM m
)
SELECT a.category, a.purchase_month, a.gmv_items,
       (SELECT b.gmv_items FROM w b WHERE b.category = a.category AND b.mi = a.mi - 1) AS prev_month_gmv,
       CAST(CAST(CAST(sign(CAST(CAST(((SELECT SUM(b.gmv_items) FROM w b WHERE b.category = a.category AND b.mi BETWEEN a.mi - 2 AND a.mi)) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST(((SELECT SUM(b.gmv_items) FROM w b WHERE b.category = a.category AND b.mi BETWEEN a.mi - 2 AND a.mi)) * 100 AS HUGEINT) AS HUGEINT)) * 100 + CAST(300 AS HUGEINT)) // NULLIF(2 * CAST(300 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS DECIMAL(22,2)) AS moving_avg_3m
FROM w a
