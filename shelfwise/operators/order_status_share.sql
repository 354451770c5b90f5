WITH g AS (SELECT status, count(*) AS order_count FROM book_orders GROUP BY status)
SELECT status, order_count, CAST(CAST((20000 * CAST(order_count AS HUGEINT) + ((SELECT sum(order_count) FROM g))) // NULLIF(2 * ((SELECT sum(order_count) FROM g)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS percentage FROM g
