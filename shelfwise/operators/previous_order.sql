WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), ot AS (SELECT order_id, customer_id, order_date, sum(line_total) AS v FROM sales GROUP BY 1, 2, 3),
w AS (SELECT ot.*, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS pd,
  lag(v) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS pv FROM ot WHERE customer_id IN (SELECT customer_id FROM customers))
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, w.order_id, w.order_date, CAST(w.v AS DECIMAL(18,2)) AS order_value,
  w.pd AS previous_order_date, CAST(w.pv AS DECIMAL(18,2)) AS previous_order_value,
  CAST(date_diff('day', CAST(w.pd AS DATE), CAST(w.order_date AS DATE)) AS INTEGER) AS days_since_last_order
FROM w JOIN customers c ON c.customer_id = w.customer_id
