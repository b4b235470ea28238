-- Pairs of categories bought together in one order, with the number of such orders.
WITH cat AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
b AS (
  SELECT DISTINCT i.order_id, c.category
  FROM order_items i JOIN cat c ON c.product_id = i.product_id
  WHERE c.category IS NOT NULL
)
SELECT x.category AS category_a, y.category AS category_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category
GROUP BY 1, 2
