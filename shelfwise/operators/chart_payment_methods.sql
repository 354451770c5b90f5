SELECT payment_method, count(*) AS count, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM payments WHERE payment_status = 'Completed' GROUP BY payment_method
