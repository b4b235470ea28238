-- Per payment type: payments, share over several instalments, mean instalments, amount paid.
SELECT payment_type, COUNT(*) AS payments,
       CAST(CAST(sign(CAST(COUNT(*) FILTER (WHERE payment_installments > 1) AS HUGEINT)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE payment_installments > 1) AS HUGEINT)) * 10000 + CAST(COUNT(*) AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS installment_share,
       CAST(CAST(sign(CAST(SUM(payment_installments) * 100 AS HUGEINT)) * ((2 * abs(CAST(SUM(payment_installments) * 100 AS HUGEINT)) * 100 + CAST(COUNT(*) * 100 AS HUGEINT)) // NULLIF(2 * CAST(COUNT(*) * 100 AS HUGEINT), 0)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS avg_installments,
       CAST(SUM(payment_value) AS DECIMAL(22,2)) AS paid
FROM order_payments
WHERE payment_type IS NOT NULL AND payment_installments IS NOT NULL
GROUP BY payment_type
