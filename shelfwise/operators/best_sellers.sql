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
SELECT b.book_id, b.title, CAST(sum(s.quantity) AS BIGINT) AS copies_sold, CAST(sum(s.line_total) AS DECIMAL(18,2)) AS revenue
FROM sales s JOIN books b ON b.book_id = s.book_id GROUP BY b.book_id, b.title ORDER BY revenue DESC, b.book_id LIMIT 10
