-- Every seller row with a dense key in the order of its columns.
WITH d_seller AS (
  SELECT row_number() OVER (ORDER BY seller_id NULLS FIRST, seller_zip_code_prefix NULLS FIRST,
           seller_city NULLS FIRST, seller_state NULLS FIRST) AS seller_key,
         seller_id, seller_zip_code_prefix, seller_city, seller_state
  FROM sellers
)
SELECT * FROM d_seller
