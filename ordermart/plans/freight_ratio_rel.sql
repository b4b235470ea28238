-- Top ten categories by total freight over total item price.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
lines AS (
  SELECT i.order_id, i.price, i.freight_value, c.category
  FROM order_items i JOIN cat c ON c.product_id = i.product_id
  WHERE c.category IS NOT NULL
),

agg AS (
  SELECT category, SUM(freight_value) AS fr, SUM(price) AS pr
  FROM lines GROUP BY category HAVING SUM(price) > 0
),
r AS (
  SELECT category, CAST(fr AS DECIMAL(22,2)) AS freight_total, CAST(pr AS DECIMAL(22,2)) AS items_total,
         CAST(CAST(sign(CAST(CAST((fr) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(CAST((fr) * 100 AS HUGEINT) AS HUGEINT)) * 10000 + CAST(CAST((pr) * 100 AS HUGEINT) AS HUGEINT)) // NULLIF(2 * CAST(CAST((pr) * 100 AS HUGEINT) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS freight_to_items_ratio
  FROM agg
)
SELECT * FROM r
ORDER BY freight_to_items_ratio DESC NULLS FIRST, category ASC
LIMIT 10
