SELECT count(*) AS customers_without_orders FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM book_orders o WHERE o.customer_id = c.customer_id)
