SELECT payment_method, count(DISTINCT order_id) AS orders, CAST(CAST((2 * 100 * 100 * CAST(count(*) AS HUGEINT) + ((SELECT count(*) FROM payments))) // NULLIF(2 * ((SELECT count(*) FROM payments)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS pct,
  CAST(CAST((2 * 100 * 100 * CAST((SELECT count(*) FROM payments WHERE payment_method <> 'Cash on Delivery') AS HUGEINT) + ((SELECT count(*) FROM payments))) // NULLIF(2 * ((SELECT count(*) FROM payments)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS prepaid_pct
FROM payments GROUP BY payment_method
