-- Distinct payment types plus mixed and not_defined, keyed in label order.
WITH labels AS (
  SELECT payment_type FROM order_payments WHERE payment_type IS NOT NULL
  UNION SELECT 'mixed' UNION SELECT 'not_defined'
),
d_payment_type AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type) AS SMALLINT) AS payment_type_key, payment_type FROM labels
)
SELECT * FROM d_payment_type
