-- Every product with a dense key and its exact-match English category.
WITH d_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id NULLS FIRST, p.product_category_name NULLS FIRST, p.product_name_lenght NULLS FIRST, p.product_description_lenght NULLS FIRST, p.product_photos_qty NULLS FIRST, p.product_weight_g NULLS FIRST, p.product_length_cm NULLS FIRST, p.product_height_cm NULLS FIRST, p.product_width_cm NULLS FIRST) AS product_key,
         p.product_id, p.product_category_name, t.product_category_name_english,
         p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM products p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT * FROM d_product
