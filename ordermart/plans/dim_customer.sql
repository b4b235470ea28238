-- Every customer row with a dense key in the order of its columns.
WITH d_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_unique_id NULLS FIRST,
           customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS customer_key,
         customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM customers
)
SELECT * FROM d_customer
