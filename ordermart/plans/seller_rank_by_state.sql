-- Top five sellers by item revenue within each seller state, ties sharing a rank.
WITH s AS (
  SELECT se.seller_state, i.seller_id, CAST(COALESCE(SUM(i.price), 0) AS DECIMAL(22,2)) AS seller_gmv
  FROM order_items i JOIN sellers se ON se.seller_id = i.seller_id
  WHERE se.seller_state IS NOT NULL
  GROUP BY se.seller_state, i.seller_id
),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY seller_state ORDER BY seller_gmv DESC) AS INTEGER) AS state_rank FROM s
)
SELECT seller_state, seller_id, seller_gmv, state_rank FROM r WHERE state_rank <= 5
