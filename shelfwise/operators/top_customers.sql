WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, count(DISTINCT s.order_id) AS total_orders,
  CAST(sum(s.line_total) AS DECIMAL(18,2)) AS lifetime_value
FROM sales s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name ORDER BY lifetime_value DESC, c.customer_id LIMIT 10
