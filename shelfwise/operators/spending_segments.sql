WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), spend AS (
  SELECT s.customer_id, sum(s.line_total) AS s FROM sales s JOIN customers c ON c.customer_id = s.customer_id GROUP BY s.customer_id)
SELECT CASE WHEN s >= 10000 THEN 'High Value' WHEN s >= 5000 THEN 'Medium Value' ELSE 'Low Value' END AS spending_tier,
  count(*) AS customer_count FROM spend GROUP BY 1
