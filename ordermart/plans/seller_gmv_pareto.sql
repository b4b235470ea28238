-- Sellers ranked by item revenue with the cumulative share of all revenue.
WITH s AS (
  SELECT seller_id, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS seller_gmv
  FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
),
r AS (
  SELECT seller_id, seller_gmv,
         row_number() OVER (ORDER BY seller_gmv DESC, seller_id ASC) AS gmv_rank,
         SUM(seller_gmv) OVER (ORDER BY seller_gmv DESC, seller_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         SUM(seller_gmv) OVER () AS tot
  FROM s
)
SELECT seller_id, seller_gmv, gmv_rank,
       CAST(CAST(sign(CAST(CAST((run) * 100 AS HUGEINT) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST((run) * 100 AS HUGEINT) * 100 AS HUGEINT)) * 10000 + CAST(CAST((tot) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((tot) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS cumulative_share_pct
FROM r
