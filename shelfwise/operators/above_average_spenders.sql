WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), spend AS (SELECT customer_id, sum(line_total) AS s FROM sales GROUP BY customer_id),
m AS (SELECT sum(s) AS total, count(s) AS n FROM spend)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, CAST(sp.s AS DECIMAL(18,2)) AS total_spent
FROM spend sp JOIN customers c ON c.customer_id = sp.customer_id, m
WHERE sp.s * m.n > m.total
