WITH o AS (SELECT o.* FROM book_orders o WHERE o.customer_id IN (SELECT customer_id FROM customers)),
m AS (SELECT customer_id, max(order_date) AS d FROM o GROUP BY customer_id)
SELECT o.customer_id, c.first_name || ' ' || c.last_name AS customer_name, o.order_id, o.order_date, o.status
FROM o JOIN m ON m.customer_id = o.customer_id AND m.d = o.order_date JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id LIMIT 15
