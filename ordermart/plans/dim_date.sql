-- One row per calendar day between the date bounds.
WITH bounds AS (
  SELECT CAST(MIN(CAST(order_purchase_timestamp AS DATE)) AS DATE) AS min_date,
         CAST(MAX(GREATEST(
           COALESCE(CAST(order_purchase_timestamp AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_approved_at AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_carrier_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_delivered_customer_date AS DATE), DATE '1900-01-01'),
           COALESCE(CAST(order_estimated_delivery_date AS DATE), DATE '1900-01-01'))) AS DATE) AS max_date
  FROM shop_orders
),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM bounds, unnest(generate_series(CAST(min_date AS TIMESTAMP), CAST(max_date AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
),
d_date AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
         date,
         CAST(year(date) AS SMALLINT) AS year,
         CAST(month(date) AS SMALLINT) AS month,
         CAST(quarter(date) AS SMALLINT) AS quarter,
         strftime(date, '%B') AS month_name,
         strftime(date, '%A') AS day_name,
         CAST(week(date) AS SMALLINT) AS week_of_year,
         CAST(day(date) AS SMALLINT) AS day_of_month,
         CAST(isodow(date) AS SMALLINT) AS day_of_week,
         isodow(date) IN (6, 7) AS is_weekend
  FROM days
)
SELECT * FROM d_date
