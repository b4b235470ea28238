-- Item revenue per purchase month with the previous month's revenue and the growth in percent.
WITH m AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
         CAST(SUM(i.price) AS DECIMAL(22,2)) AS gmv_items
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1
)
SELECT m.purchase_month, m.gmv_items, p.gmv_items AS prev_gmv_items,
       CAST(CAST(CAST(sign(CAST(CAST((m.gmv_items - p.gmv_items) * 100 AS HUGEINT) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST((m.gmv_items - p.gmv_items) * 100 AS HUGEINT) * 100 AS HUGEINT)) * 100 + CAST(CAST((p.gmv_items) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((p.gmv_items) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS growth_pct
FROM m LEFT JOIN m p ON p.purchase_month = m.purchase_month - INTERVAL 1 MONTH
