SELECT payment_method, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
  CAST(CAST((2 * abs(CAST((sum(amount)) * 100 AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(CAST((sum(amount)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_transaction
FROM payments WHERE payment_status = 'Completed' GROUP BY payment_method
