-- Dense keys for the distinct buyers, in buyer id order.
SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS buyer_key
FROM (SELECT DISTINCT customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL)
