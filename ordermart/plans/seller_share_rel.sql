-- Top ten sellers by item revenue with each one's share of all item revenue.
WITH lines AS (SELECT seller_id, price FROM order_items),

s AS (SELECT seller_id, SUM(price) AS g FROM lines GROUP BY seller_id),
t AS (SELECT SUM(price) AS tot FROM lines)
SELECT s.seller_id,
       CAST(s.g AS DECIMAL(22,2)) AS seller_gmv_items,
       CAST(CAST(sign(CAST(CAST((s.g) * 100 AS HUGEINT) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST((s.g) * 100 AS HUGEINT) * 100 AS HUGEINT)) * 10000 + CAST(CAST((t.tot) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((t.tot) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS seller_share_pct
FROM s CROSS JOIN t
ORDER BY s.g DESC NULLS FIRST, s.seller_id ASC NULLS LAST
LIMIT 10
