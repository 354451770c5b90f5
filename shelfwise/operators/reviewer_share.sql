SELECT CAST(CAST((20000 * CAST((SELECT count(DISTINCT customer_id) FROM reviews) AS HUGEINT) + ((SELECT count(*) FROM customers))) // NULLIF(2 * ((SELECT count(*) FROM customers)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS pct_customers_reviewed
